"""Tests for which model data is read when recommending for a single user."""

from __future__ import annotations

from dataclasses import replace

from earshot.operators.training import TrainingSet
from earshot.plans.explicit import explicit_user_suggestions
from earshot.settings import EXPLICIT_CONFIG


def test_single_user_lookup_avoids_joining_all_vectors_to_ids(
    spark, messy, monkeypatch
):
    original_labelled = TrainingSet.labelled
    user_factors = {}

    def label_with_unreadable_users(training, fitted):
        model = original_labelled(training, fitted)
        user_factors.update(model.users.collect())
        return replace(model, users=model.users.filter("raise_error(id) IS NULL"))

    monkeypatch.setattr(TrainingSet, "labelled", label_with_unreadable_users)
    recommendations_df = explicit_user_suggestions(
        spark, messy, setting=replace(EXPLICIT_CONFIG, iterations=1)
    )
    top_row = recommendations_df.first()
    assert top_row.user_vector == user_factors[top_row.user_id]
