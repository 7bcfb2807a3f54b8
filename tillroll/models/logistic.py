"""Logistic regression on numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean `label_col` and return its probability as an expression over `feature_cols`.

    Scoring then runs as column arithmetic in the scan stage. If the training data does not contain both classes,
    no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    num_rows, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(
        train_df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    model = LogisticRegression(regParam=1 / num_rows, maxIter=50, tol=1e-5).fit(
        assembled
    )
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
