"""Test line deduplication against a brute-force reference that tracks every window."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from corpus_pipeline import drop_repeated_lines
from earshot.llm.line_dedup import _fingerprints, _line_hashes, delete_repeated_lines
from earshot.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
)


def brute_force_line_dedup(rows, min_lines, min_bytes=200, min_documents=float("inf")):
    seen, results, doc_counts = set(), {}, Counter()
    for _, text in set(rows):
        doc_counts.update({(line.strip(" \t\r"),) for line in (text or "").split("\n")})
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines = (text or "").split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for start in range(len(non_blank_indices)):
            for stop in range(
                start + 1, min(start + min_lines, len(non_blank_indices)) + 1
            ):
                window = tuple(
                    lines[i].strip(" \t\r") for i in non_blank_indices[start:stop]
                )
                is_long = (
                    len(window) == min_lines
                    or len("".join(window).encode()) >= min_bytes
                )
                if (is_long or doc_counts[window] >= min_documents) and window in seen:
                    removed_indices.update(
                        range(non_blank_indices[start], non_blank_indices[stop - 1] + 1)
                    )
                seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed_indices))
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize(
    "min_lines, min_bytes", [(1, 200), (3, 200), (5, 200), (3, 4), (6, 7)]
)
def test_removes_exactly_the_later_occurrences_of_each_window(
    cramped, min_lines, min_bytes
):
    rng = Random(min_lines)
    lines = ["a", "b", "c", "d", " a\r", "", " ", "é", "longer"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "z\n" * 30]))
    rows += [rows[0], rows[50], (None, texts[7])]
    thresholds = {"min_lines": min_lines, "min_bytes": min_bytes}
    result = delete_repeated_lines(make_documents_df(cramped, rows), **thresholds)
    assert count_row_occurrences(
        result, "doc_id", "text", "n_lines_removed"
    ) == brute_force_line_dedup(rows, **thresholds)


def test_removes_frequent_lines_individually_and_within_longer_windows(cramped):
    rng = Random(7)
    lines = ["a", " a\r", "b", "", *map(str, range(40))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(80)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "p\na\nq\nr", "p\na\nq\ns"]))
    rows += [*[(200, "z\nown\nz")] * 12, (None, texts[7])]
    result = delete_repeated_lines(make_documents_df(cramped, rows), min_documents=10)
    expected = brute_force_line_dedup(rows, 3, min_documents=10)
    assert (
        count_row_occurrences(result, "doc_id", "text", "n_lines_removed") == expected
    )


def test_pipeline_keeps_only_first_occurrence_of_footer(spark):
    # Synthetic data: a footer in 20 documents and a heading in 19.
    bodies = ["body 0", *(f"Notes\nbody {doc_id}" for doc_id in range(1, 20))]
    rows = [
        (doc_id, f"{body}\nAll rights reserved.") for doc_id, body in enumerate(bodies)
    ]
    result = drop_repeated_lines(spark, make_documents_df(spark, rows), "")
    assert set(count_row_occurrences(result, "doc_id", "text")) == {
        rows[0],
        *enumerate(bodies[1:], 1),
    }


def test_removes_duplicate_paragraph_and_heading_but_keeps_standalone_heading(spark):
    paragraph = generate_text(Random(0), 50)
    original_text = f"Notes\n{paragraph}\nThe end"
    rows = [
        (1, original_text),
        (2, f"x\n{paragraph}\ny"),
        (3, f"Notes\n{paragraph}\nz"),
        (4, "Notes\nw"),
    ]
    result = delete_repeated_lines(make_documents_df(spark, rows))
    assert set(count_row_occurrences(result, "doc_id", "text")) == {
        rows[0],
        (2, "x\ny"),
        (3, "z"),
        rows[3],
    }


def test_detects_duplicate_window_whose_lines_first_occur_separately(spark):
    rows = [
        (1, "a\n1\n2\nb\n3\n4\nc"),
        (2, "a\nb\nc"),
        (3, "x\na\n\nb\nc\ny"),
        (3, "other"),
    ]
    input_df = make_documents_df(spark, rows)
    result = delete_repeated_lines(input_df)
    assert set(count_row_occurrences(result, "doc_id", "text")) == {
        rows[0],
        rows[1],
        (3, "x\ny"),
        rows[3],
    }
    assert sorted(result.columns) == sorted(input_df.columns)
    assert set(count_row_occurrences(result, "row", "lines", "runs", "version")) == {
        ("clash",) * 4
    }


def test_long_text_is_winnowed_and_fully_deduplicated(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    input_df = make_documents_df(spark, [(1, long_text), (2, f"{long_text}\nthe end")])
    n_fingerprints = _fingerprints(_line_hashes(input_df), 7, 200).count()
    assert n_fingerprints == pytest.approx(120_000 / 4, rel=0.05)
    assert set(count_row_occurrences(delete_repeated_lines(input_df), "text")) == {
        (long_text,),
        ("the end",),
    }


def test_handles_empty_table(spark):
    assert delete_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, samples):
    result = deduplicated_lines(spark, samples / "sf0.01")
    rows = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    expected = brute_force_line_dedup(rows, 3, min_documents=20)
    assert (
        count_row_occurrences(result, "doc_id", "text", "n_lines_removed") == expected
    )
    assert result.filter("n_chars != length(text)").isEmpty()
