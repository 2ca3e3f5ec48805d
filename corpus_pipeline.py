"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.llm.co_training import score_quality
from earshot.llm.decontamination import find_contaminated_documents
from earshot.llm.jaccard_join import remove_near_duplicates
from earshot.llm.line_dedup import delete_repeated_lines
from earshot.llm.queries import BOILERPLATE_DOCUMENTS, packed, with_char_counts
from earshot.llm.tables import read_table
from earshot.sources.staging import delete_staged, stage, staging_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic and empty documents."""
    df = docs.selectExpr(
        "doc_id", "text", "source", "lang", "struct(* EXCEPT (text)) AS others"
    )
    filtered_df = score_quality(df, read_table(spark, sf_dir, "labels")).filter("keep")
    return filtered_df.select("others.*", "text").select(_quoted_columns(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and boilerplate, dropping documents that become blank."""
    df = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")
    deduped_df = delete_repeated_lines(df, min_documents=BOILERPLATE_DOCUMENTS)
    filtered_df = deduped_df.filter(r"n_lines_removed = 0 OR text RLIKE '\\S'")
    return with_char_counts(
        filtered_df.select("others.*", "text").select(_quoted_columns(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any rows sharing their ids."""
    flagged_df = find_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return docs.join(
        flagged_df, docs["doc_id"].eqNullSafe(flagged_df["doc_id"]), "anti"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into training sequence segments, with their token ids."""
    return packed(docs)


def _quoted_columns(docs: DataFrame) -> list[str]:
    return ["`{}`".format(name.replace("`", "``")) for name in docs.columns]


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Intermediate results are staged as Parquet on shared storage and read back, so losing an
    executor recomputes at most one stage. Staged data is deleted as soon as it is no longer needed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES[:-1]:
        with staging_scope() as scope:
            staged_df = scope.keep(stage(transform(spark, docs, sf_dir)))
        delete_staged(docs)
        docs = staged_df
    return STAGES[-1][1](spark, docs, sf_dir)
