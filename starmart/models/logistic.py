"""Logistic regression, fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

REGULARISATION = 0.01
MAX_ITERATIONS = 30


def fit_probability(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model and return an expression for the probability that ``label_col`` is true.

    ``features`` must be finite and non-null. If a class is absent, return the smoothed base rate.
    """
    positives, total = df.agg(count_if(label_col), count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    training_df = df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(training_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
