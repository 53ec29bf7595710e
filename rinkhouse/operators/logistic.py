"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, least, lit

PRIOR_WEIGHT = 0.5


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], label_column: str
) -> Column:
    """Fit on rows with a ``weight``; return the probability of label 1 in terms of ``features``.

    Standardized coefficients have a unit normal prior, and each label gets a half-weight
    pseudo-observation at the feature means, so small or single-class datasets still give
    conservative predictions. ``examples`` is read three times; materialize it first if it is
    expensive to compute.
    """
    double_features = [feature.cast("double") for feature in features]
    # Clamp each mean to [min, max]. Otherwise rounding could give a constant feature a tiny
    # variance, which standardization would amplify.
    clamped_means = (
        greatest(F.min(feature), least(avg(feature), F.max(feature)))
        for feature in double_features
    )
    total_weight, feature_means = examples.agg(
        F.sum("weight"), array(*clamped_means)
    ).first()
    if not total_weight:
        return lit(0.5)
    prior_labels = examples.sparkSession.range(2, numPartitions=1)
    training_df = (
        examples.select(
            array(*double_features).alias("features"),
            col(label_column).alias("label"),
            "weight",
        )
        .union(prior_labels.select(lit(feature_means), "id", lit(PRIOR_WEIGHT)))
        .withColumn("features", array_to_vector("features"))
    )
    model = LogisticRegression(weightCol="weight", regParam=1 / total_weight).fit(
        training_df
    )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
