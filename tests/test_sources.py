"""Test schema validation, output overwrites, vector serialization and staging."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest

from earshot.functions.vectors import format_vector, parse_numbers
from earshot.plans import exploration, preparation, search, stored_models
from earshot.sources.staging import (
    delete_staged,
    get_checkpoint_dir,
    stage,
    staging_scope,
)
from earshot.sources.tables import SchemaError, read_table
from earshot.sources.vector_files import read_lines, read_vectors
from tests import made_up
from tests.helpers import get_physical_plan, read_vector_file, make_vector_df


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        (["'u' AS user_id", "1L AS count"], "track_id should be string but is missing"),
        (
            ["'u' AS user_id", "'t' AS track_id", "'1' AS count"],
            "should be bigint but is string",
        ),
    ],
)
def test_read_table_rejects_invalid_schema(spark, output, columns, fault):
    output.table("plays", spark.range(1).selectExpr(*columns))
    with pytest.raises(SchemaError, match=fault):
        read_table(spark, {"plays_train": output.path("plays")}, "plays_train")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy):
    assert "GreaterThanOrEqual(count,2)" in get_physical_plan(
        preparation.drop_single_plays(spark, messy)
    )
    plan = get_physical_plan(exploration.user_split_membership(spark, messy))
    assert plan.count("ReadSchema: struct<user_id:string>") == 3


def test_reload_overwrites_plays_and_quarantine(spark, messy, tmp_path, output):
    loaded_rows = Counter(
        preparation.load_plays(spark, messy, output_dir=output.folder).collect()
    )
    invalid_rows = Counter(
        {row: n for row, n in loaded_rows.items() if row.status != "ok"}
    )
    assert Counter(output.read("quarantine").collect()) == invalid_rows
    assert output.read("plays/split=train").count() == len(
        made_up.get_valid_plays("plays_train")
    )

    tables = {
        "plays_train": [],
        "plays_validation": [],
        "plays_test": [("u", "t", 1, 0)],
    }
    smaller_data = made_up.write_tables(tmp_path / "in", **tables)
    preparation.load_plays(spark, smaller_data, output_dir=output.folder)
    assert output.read("plays").collect() == [("u", "t", 1, "test")]
    assert output.read("quarantine").isEmpty()


def test_job_refuses_to_overwrite_input(spark, tmp_path):
    tables = dict.fromkeys(
        ["plays_train", "plays_validation", "plays_test"], [("u", "t", 1, 0)]
    )
    data = made_up.write_tables(tmp_path / "plays", **tables)
    with pytest.raises(ValueError, match="would change the input"):
        preparation.load_plays(spark, data, output_dir=tmp_path)
    assert read_table(spark, data, "plays_train").count() == 1


def test_progress_dir_is_keyed_by_inputs_and_options(tmp_path, output):
    data = {"plays_train": tmp_path / "parts"}

    def get_progress_dir(*options):
        return output.progress(data, ["plays_train"], *options).folder

    made_up.write_table(
        tmp_path / "parts" / "0.parquet", "plays_train", [("u", "t", 1, 0)]
    )
    original_dir = get_progress_dir(1)
    assert get_progress_dir(1) == original_dir != get_progress_dir(2)
    made_up.write_table(
        tmp_path / "parts" / "0.parquet", "plays_train", [("u", "t", 2, 0)]
    )
    assert get_progress_dir(1) != original_dir


def test_malformed_lines_are_quarantined_with_raw_text(spark, messy, output):
    search.parse_vector_lines(spark, messy, output_dir=output.folder)
    rejected_rows = output.read("quarantine").filter("source = 'query'").collect()
    assert Counter(row.features for row in rejected_rows) == Counter(
        made_up.MALFORMED_LINES
    )
    n_accepted = output.read("vectors").filter("source = 'query'").count()
    assert n_accepted + len(rejected_rows) == len(made_up.TABLES["query_lines"])


def test_finite_floats_round_trip_exactly(spark):
    values = (
        np.random.default_rng(0)
        .integers(2**32, size=4000, dtype=np.uint32)
        .view(np.float32)
    )
    vector = [
        *values[np.isfinite(values)].tolist(),
        0.0,
        2.0**-149,
        float(np.finfo("f").max),
    ]
    formatted_df = make_vector_df(spark, {0: vector}).select(
        format_vector("vector").alias("line")
    )
    assert formatted_df.select(parse_numbers("line")).first()[0] == vector


def test_exported_vectors_round_trip_exactly(spark, messy, empty, output):
    rows = stored_models.export_user_vectors(
        spark, messy, output_dir=output.folder
    ).collect()
    users = made_up.get_valid_vectors("user", "features")
    test_users = {
        row[0]: users[row[0]] for row in made_up.TABLES["plays_test"] if row[0] in users
    }
    for name, expected in {"all_users": users, "test_users": test_users}.items():
        actual = [
            (row.user_id, row.features) for row in rows if row.output_name == name
        ]
        assert sorted(actual) == sorted(expected.items())
        written_vectors = read_vector_file(output.path(f"{name}.csv"))
        assert sorted(written_vectors) == sorted(expected.values())
        reloaded_df = read_vectors(
            spark, {"query_lines": output.path(f"{name}.csv")}, "query_lines", 20
        )
        assert sorted(reloaded_df.collect()) == list(enumerate(written_vectors))

    stored_models.export_user_vectors(spark, empty, output_dir=output.folder)
    assert read_vector_file(output.path("all_users.csv")) == []
    assert read_vector_file(output.path("test_users.csv")) == []


def test_staged_results_stay_in_checkpoint_dir_until_scope_exit(spark):
    with staging_scope():
        staged_dir = get_input_dir(stage(spark.range(3)))
        assert staged_dir.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not staged_dir.exists()


def test_keep_transfers_staged_result_to_outer_scope(spark):
    with staging_scope():
        with staging_scope() as inner_scope:
            staged_dir = get_input_dir(inner_scope.keep(stage(spark.range(3))))
        assert staged_dir.exists()
    assert not staged_dir.exists()


def test_delete_staged_ignores_unstaged_tables(spark, output):
    output_df = output.table("kept", spark.range(3))
    delete_staged(output_df)
    assert get_input_dir(output_df).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_lines_preserves_line_numbers(spark, tmp_path):
    csv_dir = tmp_path / "vectors.csv"
    csv_dir.mkdir()
    # Deliberately malformed input: blank lines, a repeated header and unquoted lines.
    (csv_dir / "part-0.csv").write_text(
        'features\n"[1.0, 2.0]"\n\nfeatures\n[3.0, 4.0]\n'
    )
    (csv_dir / "part-1.csv").write_text('features\r\n \r\n"[5.0, 6.0]"')
    data = {"query_lines": str(csv_dir)}
    expected_lines = ["[1.0, 2.0]", "", "features", "[3.0, 4.0]", " ", "[5.0, 6.0]"]
    assert sorted(read_lines(spark, data, "query_lines").collect()) == list(
        enumerate(expected_lines)
    )
