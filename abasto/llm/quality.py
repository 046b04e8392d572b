"""A weakly supervised quality classifier based on data programming (Ratner et al., 2016).

Heuristic labelling functions (LFs) vote on each document. Expectation-maximisation estimates each
LF's accuracy from their agreements and disagreements, giving each document a probabilistic label.
A linear model over hashed features is trained on those labels, so it can also score texts on which
every LF abstains.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

from abasto.llm.arrays import list_array_to_matrix, pack_rows, unpack_rows
from abasto.llm.batches import map_text_slices, sum_over_tasks
from abasto.llm.quality_features import (
    FEATURE_SCALE,
    NUM_FEATURES,
    STATISTICS,
    featurize_texts,
)
from abasto.llm.tables import deduplicate_by_key, materialize


class LabellingFunction(NamedTuple):
    """A rule that votes ``is_good`` when its SQL ``condition`` over ``STATISTICS`` is true."""

    name: str
    is_good: bool
    condition: str


# Positive quality signals are only meaningful for text that looks like prose.
_IS_PROSE_SQL = "plain_words > 0.65 and stutters < 0.1"

LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", False, "symbol_words > 0.25"),
    LabellingFunction("shouting", False, "shouted_words > 0.4"),
    LabellingFunction("few_letters", False, "letterless_words > 0.3 or n_words = 0"),
    LabellingFunction("few_plain_words", False, "plain_words < 0.65"),
    LabellingFunction("no_short_words", False, "short_words < 0.08 and n_words >= 20"),
    LabellingFunction("stuttering", False, "stutters > 0.25 and n_words >= 4"),
    LabellingFunction("repeated_phrases", False, "repeated_trigrams > 0.5"),
    LabellingFunction(
        "small_vocabulary",
        False,
        "distinct_words <= least(0.55, 3 / sqrt(n_words + 1))",
    ),
    LabellingFunction("plain_wording", True, f"{_IS_PROSE_SQL} and plain_words > 0.85"),
    LabellingFunction(
        "sentences", True, f"{_IS_PROSE_SQL} and sentence_ends between 0.02 and 0.35"
    ),
    LabellingFunction(
        "function_words", True, f"{_IS_PROSE_SQL} and short_words between 0.2 and 0.8"
    ),
    LabellingFunction(
        "varied_phrasing", True, f"{_IS_PROSE_SQL} and repeated_trigrams < 0.1"
    ),
)

# Vote patterns are collected to the driver, and n LFs can produce up to 2 ** n of them.
MAX_LABELLING_FUNCTIONS = 16
# A priori, a negative vote is more informative than a positive one.
_INITIAL_ACCURACY = {False: 0.9, True: 0.7}
_INITIAL_GOOD_PRIOR = 0.7
# Strength of the priors above, as a pseudo-count of votes.
_PRIOR_VOTES = 10
_MAX_ITERATIONS = 500
_RIDGE_PENALTY = 1.0
_MATMUL_BATCH_ROWS = 2048


@dataclass(frozen=True)
class LabelModel:
    """Each LF's accuracy when it votes, and the class prior for good documents."""

    labellers: Sequence[LabellingFunction]
    accuracies: np.ndarray
    good_share: float

    @classmethod
    def fit(
        cls, lfs: Sequence[LabellingFunction], votes: np.ndarray, counts: np.ndarray
    ):
        """Fit the model by EM from the patterns in ``votes`` and their document ``counts``."""
        is_positive = np.array([lf.is_good for lf in lfs])
        initial_accuracies = np.array([_INITIAL_ACCURACY[lf.is_good] for lf in lfs])
        model = cls(lfs, initial_accuracies, _INITIAL_GOOD_PRIOR)
        for _ in range(_MAX_ITERATIONS):
            p_good = model.posteriors(votes)
            expected_correct = votes * np.where(
                is_positive, p_good[:, None], 1 - p_good[:, None]
            )
            accuracies = _smoothed_ratio(
                counts @ expected_correct, counts @ votes, initial_accuracies
            )
            good_share = _smoothed_ratio(
                counts @ p_good, counts.sum(), _INITIAL_GOOD_PRIOR
            )
            # Clip accuracies at chance level, since anything lower would invert the labels.
            previous = model
            model = cls(lfs, accuracies.clip(0.5, 0.999), good_share)
            if np.allclose(
                previous.posteriors(votes), model.posteriors(votes), 0, 1e-9
            ):
                break
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each row of ``votes``."""
        signs = np.array([1 if lf.is_good else -1 for lf in self.labellers])
        # A vote only counts as evidence to the extent that its accuracy beats the class prior.
        prior_log_odds = _logit(self.good_share)
        log_odds = prior_log_odds + votes @ (
            signs * (_logit(self.accuracies) - signs * prior_log_odds).clip(0)
        )
        return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the hashed-feature ``weights`` fitted to its labels."""

    labels: LabelModel
    weights: np.ndarray


def featurize_documents(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``STATISTICS`` and ``features``. No other step reads ``text``."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        statistics, features = featurize_texts(batch["text"])
        doc_ids = batch["doc_id"].cast(pa.int64())
        return {"doc_id": doc_ids, **statistics, "features": pack_rows(features)}

    statistics_schema = ", ".join(f"{name} double" for name in STATISTICS)
    schema = f"doc_id long, {statistics_schema}, features binary"
    doc_features = map_text_slices(
        deduplicate_by_key(docs, "doc_id", "text"), featurize_batch, schema
    )
    return materialize(doc_features, "quality-features")


def fit_quality_model(
    doc_features: DataFrame, lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> QualityModel:
    """Fit the label model and the scorer on all documents in ``doc_features``.

    The scorer is a ridge regression. Its normal equations are sums over the documents, so a single
    pass gives the exact solution regardless of partitioning.
    """
    if not 0 < len(lfs) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers"
        )
    training_data = doc_features.select(_apply_labelling_functions(lfs), "features")
    pattern_counts = training_data.groupBy("votes").count().collect()
    label_model = LabelModel.fit(
        lfs,
        np.array([row["votes"] for row in pattern_counts], bool).reshape(-1, len(lfs)),
        np.array([row["count"] for row in pattern_counts], float),
    )

    def accumulate_gram_matrix(
        gram: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in _split_batches(batches):
            targets = (
                label_model.posteriors(list_array_to_matrix(batch["votes"]))
                - label_model.good_share
            )
            augmented = np.column_stack([_unpack_features(batch), targets])
            gram += augmented.T @ augmented

    gram = sum_over_tasks(
        training_data, accumulate_gram_matrix, (NUM_FEATURES + 1, NUM_FEATURES + 1)
    )
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(NUM_FEATURES), gram[:-1, -1]
    )
    return QualityModel(label_model, weights)


def score_quality(
    doc_features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score documents with a fitted model. See ``classify_quality`` for the output columns."""
    label_model = model.labels

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            scores = label_model.good_share + _unpack_features(batch) @ model.weights
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores.clip(0, 1) * (batch["n_words"].to_numpy() > 0),
                    "weak_label": label_model.posteriors(
                        list_array_to_matrix(batch["votes"])
                    ),
                    "votes": batch["votes"],
                }
            )

    negative_lf_names = [
        when(col("votes")[i], lf.name)
        for i, lf in enumerate(label_model.labellers)
        if not lf.is_good
    ]
    return (
        doc_features.select(
            "doc_id",
            "n_words",
            "features",
            _apply_labelling_functions(label_model.labellers),
        )
        .mapInArrow(
            score_batches,
            "doc_id long, score double, weak_label double, votes array<boolean>",
        )
        .select(
            "doc_id",
            "score",
            (col("score") >= threshold).alias("kept"),
            "weak_label",
            array_compact(array(*negative_lf_names).cast("array<string>")).alias(
                "objections"
            ),
        )
    )


def classify_quality(
    docs: DataFrame,
    lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    threshold: float = 0.5,
) -> DataFrame:
    """Train a quality model on the documents (``doc_id``, ``text``) and score each of them.

    Returns ``doc_id``, ``score`` (0 to 1), ``kept`` (whether the score is at least ``threshold``),
    the posterior ``weak_label``, and ``objections`` (the names of the LFs that voted negative).

    Null texts and texts with no words score 0, and identical texts get the same score. Rows with a
    null id are dropped, documents are deduplicated by id, and empty input gives an empty result.
    The default LFs assume a script with whitespace-separated words.
    """
    doc_features = featurize_documents(docs)
    return score_quality(doc_features, fit_quality_model(doc_features, lfs), threshold)


def _apply_labelling_functions(lfs: Sequence[LabellingFunction]) -> Column:
    votes = (coalesce(expr(lf.condition), lit(False)) for lf in lfs)
    return array(*votes).cast("array<boolean>").alias("votes")


def _unpack_features(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_rows(batch["features"], np.int8) / FEATURE_SCALE


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            yield batch.slice(start, _MATMUL_BATCH_ROWS)


def _smoothed_ratio(numerator, denominator, prior):
    return (numerator + _PRIOR_VOTES * prior) / (denominator + _PRIOR_VOTES)


def _logit(p):
    return np.log(p / (1 - p))
