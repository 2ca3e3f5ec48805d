"""Test that samples and splits are correctly sized, unbiased and reproducible from a seed."""

from __future__ import annotations

from collections import Counter
from math import ceil, sqrt

import pytest
from earshot.plans import samples
from tests import made_up
from tests.made_up import EDGE_CASE_IDS, SHARED_ID

USERS = [f"u{number}" for number in range(292)] + EDGE_CASE_IDS
PLAYS = [(user, f"t{track}", 1 + track % 2) for user in USERS for track in range(20)]
PLAYS += [
    (None, "t1", 1),
    (None, "t1", 5),
    ("u1", None, 3),
    ("u2", "t9", None),
    ("u3", "t9", -1),
]
# A third of the rows are exact duplicates of two rows from a single account.
TRAIN = [(*play, row_index) for row_index, play in enumerate(PLAYS)]
TRAIN += [(SHARED_ID, "t0", 1, -1), (SHARED_ID, "t1", 2, -2)] * 1501
VALIDATION = [(user, None, None, 0) for user in [*USERS[:50], "stranger", None]]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("plays")
    return made_up.write_tables(
        data_dir, plays_train=TRAIN, plays_validation=VALIDATION
    )


def count_row_occurrences(df):
    return Counter(map(tuple, df.collect()))


def count_rows_per_user(rows):
    return Counter(row[0] for row in Counter(rows).elements())


def is_within_sampling_error(sample_size, population_size, fraction):
    return abs(sample_size - population_size * fraction) <= 4 * sqrt(
        population_size * fraction
    )


def test_row_sample_draws_duplicates_independently_and_records_stats(
    spark, data, output
):
    sample = count_row_occurrences(
        samples.random_row_sample(spark, data, fraction=0.1, output_dir=output.folder)
    )
    assert sample <= Counter(TRAIN)
    assert is_within_sampling_error(sample.total(), len(TRAIN), 0.1)
    assert is_within_sampling_error(count_rows_per_user(sample)[SHARED_ID], 3002, 0.1)
    assert count_row_occurrences(output.read("plays_train_random_10")) == sample

    counts = [count for _, _, count, _ in sample if count is not None]
    assert output.noted("random_row_sample") == {
        "n_rows": sample.total(),
        "n_users": len(count_rows_per_user(sample).keys() - {None}),
        "min_count": min(counts),
        "max_count": max(counts),
    }


def test_random_split_assigns_each_row_exactly_once(spark, data, output):
    rows = samples.random_split(spark, data, output_dir=output.folder).collect()
    assert Counter(row[:4] for row in rows) == Counter(TRAIN)
    for split, fraction in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
        split_rows = [row for row in rows if row.split == split]
        assert is_within_sampling_error(len(split_rows), len(TRAIN), fraction)
        assert is_within_sampling_error(
            count_rows_per_user(split_rows)[SHARED_ID], 3002, fraction
        )
        assert output.noted("random_split")[f"n_{split}"] == len(split_rows)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_user_sample_keeps_full_history_for_exact_fraction_of_users(
    request, session, data, output
):
    spark = request.getfixturevalue(session)
    sample = count_row_occurrences(
        samples.sample_by_user(spark, data, output_dir=output.folder)
    )
    sampled_users = set(count_rows_per_user(sample))
    assert sampled_users >= set(USERS[:50]) and None not in sampled_users
    assert len(sampled_users) == 50 + 251 * 3 // 10
    assert sample == Counter(row for row in TRAIN if row[0] in sampled_users)
    assert output.noted("sample_by_user") == {"n_candidates": 251, "n_drawn": 75}


def test_stratified_sample_selects_single_plays_from_half_of_users(spark, data):
    sample = count_row_occurrences(
        samples.stratified_sample_run(spark, data, fraction=1.0)
    )
    sampled_users = set(count_rows_per_user(sample))
    assert len(sampled_users) == 301 // 2 and None not in sampled_users
    assert sample == Counter(
        row for row in TRAIN if row[0] in sampled_users and row[2] in (1, -1)
    )


def test_stratified_sample_is_named_after_input_and_overwritten(spark, data, output):
    options = {"fraction": 0.29, "output_dir": output.folder}
    samples.stratified_sample_run(spark, data, **options)
    sample = count_row_occurrences(
        samples.stratified_sample_run(spark, data, single_plays_only=False, **options)
    )
    assert count_row_occurrences(output.read("plays_train_29")) == sample
    assert {row[2] for row in sample} >= {1, 2}
    assert is_within_sampling_error(
        sample.total() - count_rows_per_user(sample)[SHARED_ID], 150 * 20, 0.29
    )


@pytest.mark.parametrize(
    ("session", "percent"), [("spark", 1), ("cramped", 1), ("cramped", 37)]
)
def test_covering_sample_selects_exact_fraction_per_user(
    request, session, percent, data
):
    spark = request.getfixturevalue(session)
    sample = count_row_occurrences(
        samples.covering_user_sample(spark, data, fraction=percent / 100)
    )
    eligible = Counter(row for row in TRAIN if row[0] is not None and (row[2] or 0) > 1)
    assert sample <= eligible
    expected_counts = {
        user: ceil(n_rows * percent / 100)
        for user, n_rows in count_rows_per_user(eligible).items()
    }
    assert count_rows_per_user(sample) == expected_counts


@pytest.mark.parametrize(
    "job",
    [
        samples.random_row_sample,
        samples.random_split,
        samples.sample_by_user,
        samples.stratified_sample_run,
        samples.covering_user_sample,
    ],
)
def test_sample_depends_on_seed_not_session_config(spark, cramped, data, job):
    baseline = count_row_occurrences(job(spark, data, seed=1))
    assert count_row_occurrences(job(cramped, data, seed=1)) == baseline
    assert count_row_occurrences(job(spark, data, seed=2)) != baseline
