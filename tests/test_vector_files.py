"""Tests for assigning line numbers to exported vector files."""

from __future__ import annotations

import numpy as np

from earshot.sources.vector_files import read_lines
from tests.helpers import measure_shuffle_bytes


def test_lines_are_numbered_across_files_and_splits_without_being_shuffled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    # Synthetic data: random vectors, with a blank line and a repeated header mid-file.
    lines = [
        str(vector) for vector in np.random.default_rng(1).random((3000, 20)).tolist()
    ]
    lines[5:7] = ["", "features"]
    header = ["features"]
    parts = [header + lines[:900], header, [], lines[900:910], header + lines[910:]]
    (folder := tmp_path / "export.csv").mkdir()
    for part_index, part in enumerate(parts):
        (folder / f"part-{part_index}.csv").write_text(
            "".join(f"{line}\n" for line in part)
        )

    results = []

    def collect_lines():
        results.extend(
            read_lines(session, {"query_lines": str(folder)}, "query_lines").collect()
        )

    shuffle_bytes = measure_shuffle_bytes(session, collect_lines)
    assert sorted(results) == list(enumerate(lines))
    assert shuffle_bytes < sum(map(len, lines)) / 20
