"""Document quality classification using an additive model over structural text features.

The model is trained on a bounded sample of labelled documents and consists of a few kilobytes of
lookup tables. Scoring takes a single pass with no shuffle. Scores depend only on the text, and null
is scored as the empty string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from ordertide.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from ordertide.llm.batches import map_texts, matrix_to_list_array
from ordertide.llm.frames import bounded_sample
from ordertide.llm.text_features import FEATURES, extract_text_features
from ordertide.workspace import materialize_parquet

MAX_TRAINING_ROWS = 40_000
THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model from ``labels``, with columns ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    Labels with a null or invalid value, or no matching document, are ignored. Labels and documents
    are deduplicated, and conflicting labels count once each. With no valid labels, every text
    scores 0.5 and passes the default threshold.

    Args:
        max_training_rows: limits both the label sample, which is broadcast to avoid shuffling
            text, and the feature rows collected to the driver.
    """
    valid_labels = materialize_parquet(
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, max_training_rows, "doc_id")
    )
    features = map_texts(
        lambda t: matrix_to_list_array(extract_text_features(t)),
        "array<double>",
        col("text"),
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize_parquet(
        labelled.select("doc_id", "quality", features.alias("features")).distinct()
    )
    # The join can fan out when texts share an id, so apply the row limit again.
    sample = bounded_sample(examples, max_training_rows, *examples.columns).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    targets = sample["quality"].to_numpy()
    # Sort so that floating-point rounding, and hence the model, is independent of input row order.
    order = np.lexsort([targets, *feature_matrix.T])
    return fit_additive_model(feature_matrix[order], targets[order], boosting)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the predicted probability that a text is high quality."""
    return map_texts(
        lambda t: pa.array(model.probabilities(extract_text_features(t))),
        "double",
        text,
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, score and predicted (1 if score >= ``threshold``) for each input row."""
    scores = docs.select("doc_id", quality_score(col("text"), model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(col("text"), model) >= threshold)
