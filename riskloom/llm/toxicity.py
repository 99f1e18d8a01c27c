"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

A text's evidence is its per-word log-likelihood ratio of toxic to non-toxic. Platt scaling, fitted
on out-of-fold evidence, converts it to a probability. Training uses a bounded sample of the
labelled documents; scoring processes every word and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.kneser_ney import ClassModels, fit_class_models
from riskloom.llm.sharing import broadcast_or_raise
from riskloom.llm.texts import (
    column,
    map_slices,
    slices,
    text_or_empty,
    with_struct_fields,
)
from riskloom.operators.bounded import broadcast_if_small
from riskloom.sources.workspace import checkpoint

THRESHOLD = 0.3
_NUM_FOLDS = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for toxicity training and scoring.

    ``max_per_class`` caps the number of labelled training documents per class. Counts up to
    ``discount`` rely entirely on the shared backoff distribution.

    Even toxic text consists mostly of non-toxic words, and small differences between the models
    reflect topic and language. Both classes therefore start from a word's non-toxic likelihood and
    add the toxic likelihood in excess of ``margin`` times that baseline, scaled by ``toxic_weight``
    or ``ordinary_weight``. The ratio of the weights caps the likelihood ratio of a single word.
    ``prior_words`` smooths the per-word mean for short texts.
    """

    max_per_class: int = 3000
    discount: float = 2.0
    margin: float = 5.0
    toxic_weight: float = 0.02
    ordinary_weight: float = 0.004
    prior_words: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """The non-toxic and toxic language models, with their Platt scaling coefficients."""

    classes: ClassModels
    settings: ToxicitySettings
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        sqrt_evidence = _signed_sqrt(evidence(texts, self.classes, self.settings))
        return _logistic(self.slope * sqrt_evidence + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Sampling uses a hash of the id, so it is independent of partitioning. Null ids and other label
    values are ignored. A document with conflicting labels is treated as toxic, and duplicate ids
    use the lexicographically greatest text. If either class is missing, there is nothing to compare
    and every text scores 0.
    """
    sample_df, class_sizes = _sample_by_label(
        docs.select(column(id_col).alias("id"), column(text_col).alias("text")),
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        ),
        settings.max_per_class,
    )
    # Class 2 * k + label holds out fold k. The last two classes (k = _NUM_FOLDS) use all folds.
    all_folds_mask = sum(1 << 2 * k for k in range(_NUM_FOLDS + 1))
    classes_expr = (
        f"shiftleft({all_folds_mask}L - shiftleft(1L, 2 * int(fold)), label) AS classes"
    )
    models = fit_class_models(
        sample_df.selectExpr("text", classes_expr),
        2 * _NUM_FOLDS + 2,
        settings.discount,
    )
    slope, intercept = _fit_platt_scaling(
        *_score_out_of_fold(sample_df, models, settings), class_sizes
    )
    return ToxicityModel(
        _select_out_of_fold_models(models, _NUM_FOLDS), settings, slope, intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each full text is toxic.

    The score depends only on the text. A null or empty text gets the same score as any other text
    with zero evidence.
    """
    return with_struct_fields(
        docs, F.struct(_score(docs, model, text_col).alias(score_col))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_score(docs, model, text_col) < threshold)


def evidence(
    texts: pa.Array, models: ClassModels, settings: ToxicitySettings
) -> np.ndarray:
    """Return each text's length-normalized log-likelihood ratio of toxic to non-toxic."""
    word_probs = models.likelihoods(texts)
    non_toxic_probs, toxic_probs = word_probs.values.T
    excess = np.maximum(toxic_probs - settings.margin * non_toxic_probs, 0)
    log_toxic = np.log(non_toxic_probs + settings.toxic_weight * excess)
    log_non_toxic = np.log(non_toxic_probs + settings.ordinary_weight * excess)
    totals = np.bincount(
        word_probs.owners(), log_toxic - log_non_toxic, len(word_probs)
    )
    return totals / np.maximum(word_probs.lengths + settings.prior_words, 1)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, list[int]]:
    """Return up to ``limit`` texts per label with folds assigned, and the full class sizes."""
    valid_df = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    labelled_df = checkpoint(valid_df.groupBy("id").agg(F.max("label").alias("label")))
    *class_sizes, max_id_bytes = labelled_df.selectExpr(
        "count_if(label = 0)",
        "count_if(label = 1)",
        "coalesce(max(octet_length(string(id))), 0)",
    ).first()
    class_dfs = (labelled_df.filter(F.col("label") == label) for label in (0, 1))
    non_toxic_df, toxic_df = (
        df.orderBy(F.xxhash64("id"), "id").limit(limit) for df in class_dfs
    )
    sampled_df = broadcast_if_small(
        non_toxic_df.union(toxic_df), 2 * limit * (max_id_bytes + 32)
    )
    texts_df = (
        docs.join(sampled_df, "id")
        .groupBy("id", "label")
        .agg(F.max(text_or_empty("text")).alias("text"))
    )
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    return checkpoint(texts_df.withColumn("fold", fold)), class_sizes


def _score(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = broadcast_or_raise(docs.sparkSession, model)
    text = text_or_empty(text_col)
    return map_slices(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), text, "double"
    )


def _select_out_of_fold_models(models: ClassModels, fold: int) -> ClassModels:
    return models.select([2 * fold, 2 * fold + 1])


def _score_out_of_fold(
    sample_df: DataFrame, models: ClassModels, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_models = broadcast_or_raise(sample_df.sparkSession, models)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in pc.unique(batch["fold"]).to_pylist():
                rows = batch.filter(pc.equal(batch["fold"], fold))
                oof_models = _select_out_of_fold_models(broadcast_models.value, fold)
                values = [
                    evidence(texts, oof_models, settings)
                    for texts in slices(rows["text"])
                ]
                yield pa.record_batch(
                    {"evidence": np.concatenate(values), "label": rows["label"]}
                )

    # Collects one row per sampled document. Sorting makes calibration independent of row order.
    scores = sample_df.mapInArrow(score_batches, "evidence double, label int").toArrow()
    sorted_scores = scores.sort_by([("evidence", "ascending"), ("label", "ascending")])
    broadcast_models.destroy()
    return (
        _signed_sqrt(sorted_scores["evidence"].to_numpy()),
        sorted_scores["label"].to_numpy(),
    )


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, class_sizes: list[int]
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting each class to its proportion before sampling."""
    n_sampled = np.bincount(labels, minlength=2)
    if not n_sampled.all():
        return 0.0, -np.inf
    weights = (np.array(class_sizes) / sum(class_sizes) / n_sampled)[labels]
    targets = np.array(
        [1 / (n_sampled[0] + 2), (n_sampled[1] + 1) / (n_sampled[1] + 2)]
    )[labels]
    scale = scores.std() or 1.0
    features = np.column_stack([scores / scale, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0] / scale), float(coefs[1])


def _signed_sqrt(values: np.ndarray) -> np.ndarray:
    """Apply a signed square root so that extreme scores do not flatten the calibration curve."""
    return np.sign(values) * np.sqrt(np.abs(values))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
