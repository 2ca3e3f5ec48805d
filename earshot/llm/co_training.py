"""A semi-supervised document classifier based on co-training.

Follows Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training", COLT 1998. One
model uses the content and another the metadata. In each round both score a new split of the
unlabelled documents, and each model's most confident predictions become the other's pseudo-labels.

Training features stay on the executors, where one task per view fits the models. Only the nonzero
weights and the holdout scores are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import pack_arrays, rows_to_lists, unpack_arrays
from earshot.llm.linear_models import Calibration, SparseModel, sigmoid
from earshot.llm.texts import rebatch_by_bytes, sanitize_text
from earshot.llm.views import VIEWS, Features, extract_views
from earshot.operators.frames import union_all
from earshot.sources.staging import stage, staging_scope

_BATCH_BYTES = 1 << 18
# Hold out every Nth labelled row to calibrate and combine the views.
_HOLDOUT_MODULUS = 4
_HEATS = 64


class ViewFit(NamedTuple):
    """One view's model for one target, with its margins and true labels on the holdout set."""

    model: SparseModel
    margins: np.ndarray
    truth: np.ndarray

    @classmethod
    def of(
        cls, packed: Sequence[bytes], labels: np.ndarray, n_labelled: int
    ) -> ViewFit:
        """Fit to ``labels`` (NaN if unknown), holding out part of the first ``n_labelled`` rows."""
        holdout_indices = np.arange(_HOLDOUT_MODULUS - 1, n_labelled, _HOLDOUT_MODULUS)
        train_labels = labels.copy()
        train_labels[holdout_indices] = np.nan
        model = SparseModel.fit(packed, train_labels)
        margins = [
            model.margins(Features.unpacked(packed, [row])) for row in holdout_indices
        ]
        return cls(model, np.reshape(margins, (-1, 1)), labels[holdout_indices])

    @classmethod
    def unpacked(cls, value: pa.BinaryScalar) -> ViewFit:
        """Deserialize a fit produced by :meth:`packed`."""
        features, weights, (bias,), margins, y_true = unpack_arrays(value)
        return cls(SparseModel(features, weights, bias), margins[:, None], y_true)

    def packed(self) -> bytes:
        """Serialize the fit to bytes."""
        model, margins, y_true = self
        return pack_arrays(
            [model.features, model.weights, np.array([model.bias]), margins, y_true]
        )


class Predictor(NamedTuple):
    """The per-view models and calibrations for one target, and the model that combines them."""

    models: list[SparseModel]
    calibrations: list[Calibration]
    combination: Calibration

    @classmethod
    def calibrated(cls, fits: Sequence[ViewFit]) -> Predictor:
        """Calibrate and combine the views on the holdout set."""
        models, margins, (y_true, _) = map(list, zip(*fits))
        calibrations = [
            Calibration.fit(column, y_true, np.ones(1)) for column in margins
        ]
        logits = np.column_stack(
            [cal.logits(x) for cal, x in zip(calibrations, margins)]
        )
        return cls(
            models, calibrations, Calibration.fit(logits, y_true, np.full(2, 0.5))
        )

    def view_logits(self, views: Sequence[Features]) -> np.ndarray:
        """Return the calibrated logits of each document, with one column per view."""
        margins = [
            model.margins(view)[:, None] for model, view in zip(self.models, views)
        ]
        return np.column_stack(
            [cal.logits(x) for cal, x in zip(self.calibrations, margins)]
        )


@dataclass(frozen=True)
class CoTrainedClassifier:
    """One predictor per target, and the metadata columns they read in addition to ``text``."""

    predictors: list[Predictor]
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        targets: Sequence[str],
        metadata: Sequence[str],
        *,
        most_labelled: int = 10_000,
        exchanges: int = 2,
        per_exchange: int = 400,
        confidence: float = 0.97,
    ) -> CoTrainedClassifier:
        """Train on the binary ``targets`` columns of ``labels``, which covers some ``doc_id``s.

        The training set is bounded: up to ``most_labelled`` labelled documents, sampled by hash,
        plus ``per_exchange`` pseudo-labels per round, view and target, stratified by the class
        priors. Each unlabelled document is a candidate in one of the ``exchanges`` rounds and must
        reach a calibrated probability of ``confidence``. Ties are broken by the smaller id.

        Null, non-binary and conflicting labels are treated as unknown. Training rows are
        deduplicated by id, and rows with a null id are dropped. With no labels, every score is 0.5.
        """
        docs = documents.select(
            "doc_id", sanitize_text(), _hash_metadata(metadata).alias("origins")
        )
        with staging_scope():
            labelled = stage(
                _known_labels(labels, targets).join(docs, "doc_id", "semi")
            )
            sampled_labels = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                most_labelled
            )
            samples = [_featurize_sample(docs, sampled_labels)]
            label_cols = (
                f"labels[{target * len(VIEWS)}]" for target in range(len(targets))
            )
            prior_exprs = (
                f"(nvl(sum({col}), 0) + 1) / (count({col}) + 2)" for col in label_cols
            )
            priors = np.array(samples[0].selectExpr(*prior_exprs).first())

            classifier = cls(_fit_predictors(samples, len(targets)), metadata)
            for round_index in range(exchanges):
                pool = docs.filter(F.pmod(F.hash("doc_id"), exchanges) == round_index)
                predictions = classifier._votes(pool).join(labelled, "doc_id", "anti")
                pseudo_labels = _select_pseudo_labels(
                    predictions, priors, per_exchange, confidence
                )
                samples.append(_featurize_sample(pool, pseudo_labels))
                classifier = cls(_fit_predictors(samples, len(targets)), metadata)
        return classifier

    def scores(self) -> Column:
        """Return an array column of per-target probabilities, from ``text`` and the metadata.

        Null text is treated as empty, and null metadata as a separate category.
        """
        predict = partial(_predict_combined_proba, self.predictors)
        return _make_view_udf(predict, "array<double>")(
            sanitize_text(), _hash_metadata(self.metadata)
        )

    def _votes(self, rows: DataFrame) -> DataFrame:
        """Return each document's probabilities as ``chances``, ordered by target, then view."""
        predict_by_view = partial(_predict_proba_by_view, self.predictors)
        probabilities = _make_view_udf(predict_by_view, "array<double>")(
            "text", "origins"
        )
        return rows.select("doc_id", probabilities.alias("chances"))


def score_quality(
    documents: DataFrame, labels: DataFrame, *, threshold: float = 0.5, **options: float
) -> DataFrame:
    """Train on ``quality`` and ``toxic`` in ``labels``, then score all documents without a shuffle.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``. Returns all input rows and columns plus
    ``quality_score``, ``toxic_score`` and ``keep``, overwriting input columns with those names.
    ``keep`` is true if the probabilities of being high quality and of being non-toxic both reach
    ``threshold``. ``options`` are passed to :meth:`CoTrainedClassifier.fit`.

    Null or whitespace-only text is never kept. Duplicate rows and rows with a null id are scored
    normally. With no labels, all non-blank documents are kept. Empty input produces an empty
    result.
    """
    classifier = CoTrainedClassifier.fit(
        documents, labels, ("quality", "toxic"), ("source", "lang"), **options
    )
    docs = documents.drop("quality_score", "toxic_score", "keep")
    scored = docs.select(
        F.struct("*").alias("row"), classifier.scores().alias("scores")
    )
    has_text = r"nvl(row.text RLIKE '\\S', false)"
    return scored.selectExpr(
        "row.*",
        "scores[0] AS quality_score",
        "scores[1] AS toxic_score",
        f"least(scores[0], 1 - scores[1]) >= {threshold} AND {has_text} AS keep",
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    return F.array(*(F.xxhash64(F.lit(name), name) for name in metadata)).cast(
        "array<bigint>"
    )


def _fit_predictors(samples: Sequence[DataFrame], n_targets: int) -> list[Predictor]:
    """Fit one predictor per target. The first sample is labelled; the rest are pseudo-labelled."""
    explode_views = f"posexplode(array({', '.join(VIEWS)})) AS (view, features)"
    train_rows = union_all(
        sample.selectExpr(f"{index} AS sample", "doc_id", "labels", explode_views)
        for index, sample in enumerate(samples)
    )
    by_view = train_rows.repartitionById(len(VIEWS), "view").groupBy("view")
    fit_rows = sorted(by_view.applyInArrow(_fit_view, "slot int, fit binary").collect())
    if not (fits := [ViewFit.unpacked(pa.scalar(row.fit)) for row in fit_rows]):
        fits = [ViewFit.of([], np.empty(0), 0)] * (n_targets * len(VIEWS))
    starts = range(0, len(fits), len(VIEWS))
    return [Predictor.calibrated(fits[start : start + len(VIEWS)]) for start in starts]


def _fit_view(rows: pa.Table) -> pa.Table:
    """Return one view's serialized fit for each target, keyed by ``slot``, its label index."""
    order = pc.sort_indices(
        rows, [("sample", "ascending"), ("doc_id", "ascending")]
    ).to_numpy()
    features = rows["features"]
    n_labelled = (rows["sample"].to_numpy() == 0).sum()
    packed = [features[row].as_buffer() for row in order]
    labels = pc.list_flatten(rows["labels"]).to_numpy().reshape(len(rows), -1)[order]
    slots = np.arange(
        rows["view"][0].as_py(), labels.shape[1], len(VIEWS), dtype=np.int32
    )
    fits = [ViewFit.of(packed, labels[:, slot], n_labelled).packed() for slot in slots]
    return pa.table({"slot": slots, "fit": fits})


def _predict_combined_proba(
    predictors: list[Predictor], views: Sequence[Features]
) -> pa.Array:
    logits = [
        model.combination.logits(model.view_logits(views)) for model in predictors
    ]
    return rows_to_lists(sigmoid(np.column_stack(logits)))


def _predict_proba_by_view(
    predictors: list[Predictor], views: Sequence[Features]
) -> pa.Array:
    return rows_to_lists(
        sigmoid(np.hstack([model.view_logits(views) for model in predictors]))
    )


def _make_view_udf(
    compute: Callable[[Sequence[Features]], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build a UDF over text and origins that applies ``compute`` to batches of view features."""

    def apply(texts: pa.Array, origins: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts, "origins": origins})], _BATCH_BYTES
        )
        return pa.concat_arrays(
            [compute(extract_views(*batch.columns)) for batch in batches]
        )

    # Mark as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def _known_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return valid, non-conflicting ``labels`` per ``doc_id``, ordered by target, then view."""
    values = [F.col(name).try_cast("double") for name in targets]
    valid = [F.when(value.isin(0, 1), value) for value in values]
    consistent = [
        F.when(F.min(col) == F.max(col), F.min(col)) for col in valid for _ in VIEWS
    ]
    doc_labels = labels.groupBy("doc_id").agg(F.array(*consistent).alias("labels"))
    return doc_labels.filter("exists(labels, label -> label IS NOT NULL)")


def _featurize_sample(rows: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``labels`` and view features for the sampled ids. Callers must bound the sample."""

    def pack_views(views: Sequence[Features]) -> pa.Array:
        return pa.StructArray.from_arrays([view.to_arrow() for view in views], VIEWS)

    views = _make_view_udf(pack_views, "struct<content:binary,metadata:binary>")(
        "text", "origins"
    )
    joined = rows.join(F.broadcast(stage(sampled_labels)), "doc_id")
    featurized = joined.select("doc_id", "labels", views.alias("views"))
    deduplicated = featurized.groupBy("doc_id", "labels").agg(
        F.min("views").alias("views")
    )
    return stage(deduplicated.select("doc_id", "labels", "views.*"))


def _select_pseudo_labels(
    predictions: DataFrame, priors: np.ndarray, top_k: int, min_confidence: float
) -> DataFrame:
    """Use each view's ``top_k`` most confident predictions per target as the other's ``labels``."""
    pool = predictions.selectExpr(
        "doc_id", "posexplode(chances) AS (slot, chance)"
    ).selectExpr(
        "doc_id",
        "slot",
        "round(chance) AS label",
        "greatest(chance, 1 - chance) AS sureness",
    )
    pool = pool.filter(F.col("sureness") >= min_confidence)
    # Rank within salted buckets first, so no single task sorts every upstream task's top rows.
    for salt in ([F.pmod(F.xxhash64("doc_id"), _HEATS)], []):
        window = Window.partitionBy("slot", "label", *salt).orderBy(
            F.desc("sureness"), "doc_id"
        )
        pool = pool.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top_k
        )

    prior = F.lit(np.repeat(priors, len(VIEWS)).tolist())[F.col("slot")]
    quota = top_k * F.when(F.expr("label = 1"), prior).otherwise(1 - prior)
    selected = pool.filter(F.col("rank") <= quota)
    slots = range(len(priors) * len(VIEWS))
    swapped_labels = [
        F.max(F.when(F.col("slot") == slot ^ 1, F.col("label"))) for slot in slots
    ]
    return selected.groupBy("doc_id").agg(F.array(*swapped_labels).alias("labels"))
