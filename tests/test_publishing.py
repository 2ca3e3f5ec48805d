"""Tests that published factor tables are valid inputs for the stored-model jobs."""

from __future__ import annotations

from earshot.plans.baselines import average_baseline_rmse, popularity_baseline
from earshot.plans.publishing import publish_factor_tables
from earshot.plans.stored_models import stored_model_ranking_metrics, stored_model_rmse
from earshot.sources.tables import PLAY_TABLES, resolve_table_path
from tests.made_up import get_valid_plays


def test_published_models_beat_baselines_on_test_split(spark, messy, output):
    rows = publish_factor_tables(spark, messy, output_dir=output.folder).collect()
    for kind, labels in zip(("user", "track"), zip(*get_valid_plays("plays_train"))):
        index_by_label = {row.label: row.id for row in rows if row.kind == kind}
        assert index_by_label.keys() == set(labels)
        assert sorted(index_by_label.values()) == list(range(len(index_by_label)))

    data = {table: resolve_table_path(messy, table) for table in PLAY_TABLES}
    data |= {
        table: resolve_table_path(output.folder, table)
        for table in ("user_factors", "track_factors")
    }

    def get_min_test_metric(job, metric):
        return min(
            row[metric] for row in job(spark, data).collect() if row.split == "test"
        )

    assert get_min_test_metric(stored_model_rmse, "rmse") < get_min_test_metric(
        average_baseline_rmse, "rmse"
    )
    model_mean_ap = get_min_test_metric(stored_model_ranking_metrics, "mean_ap")
    assert model_mean_ap > get_min_test_metric(popularity_baseline, "mean_ap")
