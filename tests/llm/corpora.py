"""Synthetic text generators and helpers for inspecting operator output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earshot.operators.frames import create_literal_frame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an er in ör él".split()
_STOP_WORDS = "the of and to in a is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\t\x0b\x0c\r",
    "\x00",
    "é" * 300,
    "😀 \u0301 語\xa0語",
]

# Internal and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row lines runs version bundle digest holder copies spans blob name range block layout kept "
    "labels scores others _salt count tokens n_bytes n_tokens n_lines_removed keep item_id"
).split()


def words(rng: Random, n_words: int) -> list[str]:
    """Generate a random mix of synthetic words and stop words."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        )
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate a text of ``n_words`` synthetic words with random sentence breaks."""
    return " ".join(word + "." * (rng.random() < 0.12) for word in words(rng, n_words))


def replace_random_words(rng: Random, text: str, n_words: int) -> str:
    """Replace ``n_words`` randomly chosen words in ``text``."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_words):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame with up to three partitions, adding any missing ``CONFLICTING_COLUMNS``."""
    df = create_literal_frame(spark, rows, schema).coalesce(3)
    extra_columns = [
        f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (ID, text) pairs using :func:`make_df`."""
    return make_df(spark, rows, "doc_id bigint, text string")


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and the edge cases, then add a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, "a text without an id"),
    ]


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    arrow_table = pq.read_table(data_dir / f"{table}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql(sql: str, data_dir: Path, table: str) -> pa.Table:
    """Run ``sql`` in DuckDB against a single sample table."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
        return connection.sql(sql).to_arrow_table()
