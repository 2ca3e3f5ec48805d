"""Detect documents that contain a benchmark item, verbatim or paraphrased.

1. Split documents and items into overlapping passages and embed them in a latent semantic space.
2. Compare every corpus passage with the item passages by cosine similarity. Hits with enough term
   overlap become candidates, as do all verbatim copies and quotes, which are found by exact lookup
   regardless of similarity. Only an excerpt around each candidate is retained.
3. Verify each excerpt by its longest common subsequence with the item and by the item's answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.latent_space import TermSpace, compute_idf, randomised_svd
from earshot.llm.passages import (
    BATCH_BYTES,
    BATCH_PASSAGES,
    PASSAGE_WORDS,
    Passages,
    SparseMatrix,
    to_term_ids,
)
from earshot.llm.quotes import NgramIndex
from earshot.llm.texts import (
    rebatch_by_bytes,
    sizes_to_offsets,
    concat_ranges,
    sanitize_text,
    to_binary,
)
from earshot.operators.frames import create_literal_frame, union_all
from earshot.operators.numbering import number_rows
from earshot.session import ceil_div
from earshot.sources.staging import stage, staging_scope

_CANDIDATE_SCHEMA = "doc_id bigint, item bigint, excerpt binary"
_VERIFIED_SCHEMA = "doc_id bigint, item_id bigint, overlap double, has_answer boolean"
_COSINE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores required for a match.

    The cosine thresholds apply to two passages' latent and TF-IDF vectors, relative to the maximum
    attainable for their lengths. Overlap is the fraction of an item's words that appear in order in
    a window 1.5 times its length. ``overlap`` is sufficient alone; ``overlap_with_answer`` applies
    if the answer is also present. Items without an answer fall back to keywords: the window must
    cover ``key_word_share`` of the item's IDF weight. Fewer than ``n_words`` words in order are
    indistinguishable from chance, so shorter items never match. A verbatim run of ``quoted_words``
    words matches regardless of item length.
    """

    latent_cosine: float = 0.5
    term_cosine: float = 0.3
    overlap: float = 0.8
    overlap_with_answer: float = 0.4
    key_word_share: float = 0.55
    n_words: int = 5
    quoted_words: int = 20


def find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    answer_column: str | None = None,
    thresholds: Thresholds = Thresholds(),
    rank: int = 128,
    passes: int = 1,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Match the full ``text`` of every ``doc_id`` against that of every benchmark ``item_id``.

    Ignores case, punctuation and whitespace. Returns one row per contaminated document and item:
    ``doc_id``, ``item_id``, the maximum ``overlap``, and whether the document ``has_answer``.

    The benchmark is processed in blocks of about ``block_bytes`` to bound the data collected to the
    driver and sent to tasks. Each block gets its own latent space of ``rank`` dimensions and costs
    ``passes`` + 1 scans of the corpus. Texts are never shuffled.

    Texts that are null or contain no words never match. Duplicate rows produce one result row, and
    null ids are treated like any other. Empty input produces an empty result. Other columns are
    ignored.
    """
    if min(rank, passes, block_bytes) < 1:
        raise ValueError("rank, passes and block_bytes must be at least 1")
    texts = documents.select(documents["doc_id"].cast("bigint"), sanitize_text())
    idf, n_passages = compute_idf(texts)
    with staging_scope() as scope:
        verified = [create_literal_frame(documents.sparkSession, [], _VERIFIED_SCHEMA)]
        for items in _blocks(benchmark, answer_column, block_bytes):
            passages = Passages.of(items["text"])
            if len(passages.words):
                counts = passages.term_counts()
                terms = TermSpace.of(counts, idf)
                vectors, values = randomised_svd(
                    texts, n_passages, counts, terms, rank, passes
                )
                # Scale components shared by many passages down to the weight of a single passage.
                damping = np.maximum(values * counts.n_rows**0.5, 1)
                basis = np.ascontiguousarray(vectors / damping, np.float32)
                answers = Passages.of(items["answer"])
                index = _BenchmarkIndex(
                    items["item_id"], passages, answers, terms, basis, thresholds
                )
                candidates = stage(
                    texts.mapInArrow(index.candidates, _CANDIDATE_SCHEMA)
                )
                verified.append(
                    candidates.mapInArrow(index.confirmed, _VERIFIED_SCHEMA)
                )
        max_exprs = [F.max(name).alias(name) for name in ("overlap", "has_answer")]
        return scope.keep(
            stage(union_all(verified).groupBy("doc_id", "item_id").agg(*max_exprs))
        )


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm that stores a DP row in one integer."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if matched := row & position_masks.get(word, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A block of benchmark items, and the ``basis`` that projects passages into its latent space."""

    item_ids: pa.ChunkedArray
    items: Passages
    answers: Passages
    terms: TermSpace
    basis: np.ndarray
    thresholds: Thresholds

    def candidates(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an excerpt around each candidate found by passage similarity or n-gram lookup."""
        queries = self.terms.vectors(self.items.term_counts())
        latent_queries = self._directions(queries)
        ngrams = NgramIndex.of(
            self.items, self.thresholds.n_words, self.thresholds.quoted_words
        )
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            passages = Passages.of(batch["text"])
            passage_indices, query_indices = self._similar(
                passages, queries, latent_queries
            )
            doc = passages.texts[passage_indices]
            item = self.items.texts[query_indices]
            doc_pos = passages.starts[passage_indices] - passages.word_offsets[doc]
            item_pos = self.items.starts[query_indices] - self.items.word_offsets[item]
            hits = np.hstack(
                [np.stack([doc, item, doc_pos - item_pos]), ngrams.find(passages)]
            )
            hits[2] //= PASSAGE_WORDS
            doc, item, bucket = np.unique(hits, axis=1)

            n_words = np.diff(self.items.word_offsets)[item]
            margin = (
                PASSAGE_WORDS + n_words // 2 + np.diff(self.answers.word_offsets)[item]
            )
            bounds = passages.word_offsets[doc], passages.word_offsets[doc + 1]
            start = np.clip(bounds[0] + bucket * PASSAGE_WORDS - margin, *bounds)
            stop = np.clip(
                bounds[0] + (bucket + 1) * PASSAGE_WORDS + n_words + margin, *bounds
            )
            sizes = stop - start
            excerpts = to_binary(
                passages.words[concat_ranges(start, sizes)], sizes_to_offsets(sizes)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc), "item": item, "excerpt": excerpts}
            )

    def confirmed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidates that meet the overlap thresholds or quote the item verbatim."""
        thresholds = self.thresholds
        for batch in rebatch_by_bytes(batches, BATCH_BYTES, "excerpt"):
            pairs = zip(batch["item"].to_pylist(), batch["excerpt"].to_pylist())
            checks = [
                self._check(item, np.frombuffer(words, np.uint64))
                for item, words in pairs
            ]
            lcs_length, has_answer, has_quote = map(np.array, zip(*checks))
            overlap = (
                lcs_length / np.diff(self.items.word_offsets)[batch["item"].to_numpy()]
            )
            min_overlap = np.where(
                has_answer, thresholds.overlap_with_answer, thresholds.overlap
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "item_id": self.item_ids.take(batch["item"]).combine_chunks(),
                    "overlap": overlap,
                    "has_answer": has_answer,
                }
            ).filter(
                has_quote
                | (overlap >= min_overlap) & (lcs_length >= thresholds.n_words)
            )

    def _directions(self, vectors: SparseMatrix) -> np.ndarray:
        projected = vectors.times(self.basis)
        projected /= np.sqrt(np.einsum("ij,ij->i", projected, projected) + 1e-30)[
            :, None
        ]
        return projected

    def _similar(
        self, passages: Passages, queries: SparseMatrix, latent: np.ndarray
    ) -> np.ndarray:
        """Return (document passage, item passage) index pairs that meet both cosine thresholds."""
        pairs = [np.empty((2, 0), np.int64)]
        cutoffs = self.thresholds
        # Surrounding words lower a short item's similarity; a full passage is the worst case.
        min_cosine = np.float32(
            cutoffs.latent_cosine * np.sqrt(self.items.lengths / PASSAGE_WORDS)
        )
        batch_size = min(_COSINE_BATCH_SIZE // queries.n_rows + 1, BATCH_PASSAGES)
        for start in range(0, len(passages.starts), batch_size):
            vectors = self.terms.vectors(
                passages.term_counts(slice(start, start + batch_size))
            )
            latent_cosines = self._directions(vectors) @ latent.T
            rows, cols = np.divmod(
                np.flatnonzero(latent_cosines >= min_cosine), queries.n_rows
            )
            coverage = np.minimum(
                self.items.lengths[cols] / passages.lengths[start + rows], 1
            )
            similar = (
                latent_cosines[rows, cols] / np.sqrt(coverage) >= cutoffs.latent_cosine
            )
            cosines = vectors.row_products(rows, queries, cols) / np.sqrt(coverage)
            pairs.append(
                np.stack([start + rows, cols])[
                    :, similar & (cosines >= cutoffs.term_cosine)
                ]
            )
        return np.hstack(pairs)

    def _check(self, item: int, excerpt: np.ndarray) -> tuple[int, bool, bool]:
        """Return the best window's LCS length, and whether the answer and a quote are present."""
        query = self.items.words_of(item).tolist()
        words = excerpt.tolist()
        stride = ceil_div(len(query), 2)
        starts = range(0, max(len(words) - len(query), 1), stride)
        windows = [words[start : start + len(query) + stride] for start in starts]
        lcs_length, best_window = max(
            (longest_common_subsequence(query, w), w) for w in windows
        )
        ngrams = (
            _ngrams(tokens, self.thresholds.quoted_words) for tokens in (query, words)
        )
        return (
            lcs_length,
            self._has_answer(item, excerpt, best_window),
            not set.isdisjoint(*ngrams),
        )

    def _has_answer(self, item: int, excerpt: np.ndarray, window: list[int]) -> bool:
        if len(answer := self.answers.words_of(item)):
            return answer.tobytes() in excerpt.tobytes()
        query = self.items.words_of(item)
        weights = dict(zip(query.tolist(), self.terms.idf[to_term_ids(query)].tolist()))
        idf_coverage = sum(weights.get(word, 0) for word in set(window)) / sum(
            weights.values()
        )
        return idf_coverage >= self.thresholds.key_word_share


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _blocks(
    benchmark: DataFrame, answer_column: str | None, size: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of ``size`` bytes, exceeded by at most one item."""
    answer = (sanitize_text(answer_column) if answer_column else F.lit("")).alias(
        "answer"
    )
    items = benchmark.select(
        benchmark["item_id"].cast("bigint"), sanitize_text(), answer
    ).distinct()
    sized = items.withColumn(
        "bytes", F.expr("octet_length(text) + octet_length(answer) + 16")
    )
    numbered = number_rows(sized, items.columns, "place", "bytes")
    for block in range(ceil_div(numbered.weight, size)):
        rows = numbered.rows.filter(f"(running_bytes - bytes) div {size} = {block}")
        yield rows.toArrow().sort_by("place")
