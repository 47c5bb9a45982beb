"""Spark ML logistic regression shared by the win probability and drawdown breach models."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1 << 14
_MAX_ITERATIONS = 30
# L2 regularization strength, expressed as the precision of a normal prior, so it only matters for
# rare categories and small samples.
_PRIOR_PRECISION = 4.0
# Partial sums reach the optimizer in nondeterministic order, so more digits would vary between runs.
_DIGITS = 6


def with_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
) -> DataFrame:
    """Fit the 0/1 label on ``training_df`` and add the predicted ``probability`` to ``scoring_df``.

    Numeric features must not be null. Categorical features are hashed, so unseen and null values
    need no special handling. If either class is missing from the training data, the prediction
    falls back to the smoothed base rate, which is 0.5 for an empty training set.
    """
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    if not 0 < positive_count < row_count:
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (row_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=[*numbers, *categories],
        categoricalCols=list(categories),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        labelCol=label,
        family="binomial",
        regParam=_PRIOR_PRECISION / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(hasher.transform(training_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The %s model had not converged after %d passes.", label, _MAX_ITERATIONS
        )
    scored = model.transform(hasher.transform(scoring_df))
    probability = F.round(vector_to_array(F.col("probability"))[1], _DIGITS)
    return scored.select(*scoring_df.columns, probability.alias("probability"))
