"""Jobs of the form ``job(spark, data)`` that run the operators on whole tables with defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.co_training import score_quality
from earshot.llm.decontamination import find_contaminated_documents
from earshot.llm.jaccard_join import find_similar_documents
from earshot.llm.line_dedup import delete_repeated_lines
from earshot.llm.max_score import quantize, top_k_by_max_score
from earshot.llm.packing import pack_documents
from earshot.llm.repeated_spans import remove_repeated_spans
from earshot.llm.secret_ledger import BASE_RULES, SecretLedger
from earshot.llm.site_style_tree import extract_main_text
from earshot.llm.tables import default_tokenizer, read_table
from earshot.llm.token_counts import count_tokens
from earshot.sources.staging import create_scratch_dir
from earshot.sources.tables import DataLocation

BOILERPLATE_DOCUMENTS = 20
CONTEXT_TOKENS = 2048
END_ID = 1


def deduplicated_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove repeated runs of three lines or 200 bytes, and lines shared by 20 documents."""
    documents = read_table(spark, data, "documents")
    return with_char_counts(
        delete_repeated_lines(documents, min_documents=BOILERPLATE_DOCUMENTS)
    )


def benchmark_leaks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find contaminated documents, returning one row per document and matched benchmark item."""
    documents, benchmark = (
        read_table(spark, data, name) for name in ("documents", "benchmark")
    )
    return find_contaminated_documents(documents, benchmark)


def token_counts(
    spark: SparkSession, data: DataLocation, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data, "documents"), tokenizer or default_tokenizer()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract each page's main text and add its character count."""
    texts = extract_main_text(read_table(spark, data, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_pieces(
    spark: SparkSession, data: DataLocation, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    return packed(read_table(spark, data, "documents"), tokenizer).drop("ids")


def nearest_embeddings(
    spark: SparkSession, data: DataLocation, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``.

    The score is the inner product after quantizing components down to steps of 1/256.
    Self-matches are excluded.
    """
    vectors = read_table(spark, data, "embeddings").select(
        F.col("vec_id").alias("id"), quantize("embedding", 256).alias("weights")
    )
    queries = vectors.filter(F.col("id") % query_every == 0)
    return top_k_by_max_score(queries, vectors, k, skip_own=True).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_span_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize, per document, the result of removing repeated substrings of at least 400 bytes."""
    return remove_repeated_spans(read_table(spark, data, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_report(
    spark: SparkSession, data: DataLocation, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets: their ``spans``, plus counts and a digest of the base kinds.

    Pass the ``ledger_dir`` of an earlier run to scan only new texts.
    """
    ledger = SecretLedger(spark, ledger_dir or create_scratch_dir(spark))
    scanned = ledger.scan(read_table(spark, data, "documents"), ["doc_id"])

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8 on five-word shingles)."""
    return find_similar_documents(read_table(spark, data, "documents"))


def quality_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it."""
    scored = score_quality(
        read_table(spark, data, "documents"), read_table(spark, data, "labels")
    )
    return scored.select("doc_id", "quality_score", "toxic_score", "keep")


def packed(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents into context-length sequences and add ``ids_crc32`` to each piece."""
    tokenizer_path = tokenizer or default_tokenizer()
    return pack_documents(
        documents, tokenizer_path, end_id=END_ID, window=CONTEXT_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def with_char_counts(documents: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column from ``text``, if that column exists."""
    dtype = dict(documents.dtypes).get("n_chars")
    return (
        documents.withColumn("n_chars", F.length("text").cast(dtype))
        if dtype
        else documents
    )
