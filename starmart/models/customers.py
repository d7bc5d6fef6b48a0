"""Customer segmentation and churn prediction."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    log1p,
    months_between,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from starmart.models import CUTOFF
from starmart.models.logistic import fit_probability
from starmart.operators.frames import union_all
from starmart.reports.customers import compute_rfm_metrics
from starmart.reports.star import LAST_CLOSE_DATE, Star, open_star
from starmart.scratch import checkpoint
from starmart.sources.extracts import Source

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")
# Prevents a few orders on neighbouring days from inflating the order rate.
_PACE_PADDING_DAYS = 90


def customer_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    as_of: date = LAST_CLOSE_DATE,
    seed: int = 0,
) -> DataFrame:
    """Cluster buyers by recency, frequency and revenue (RFM) using k-means.

    The metrics are heavy-tailed and in different units, so they are log-transformed and
    standardised first. Otherwise the few largest customers would form their own segments.
    """
    rfm = checkpoint(compute_rfm_metrics(open_star(spark, source), as_of))
    log_metrics = [log1p(name) for name in _RFM_COLUMNS]
    moments = rfm.agg(*[struct(avg(x), stddev_pop(x)) for x in log_metrics]).first()
    if not any(stddev for _, stddev in moments):
        return rfm.withColumn("segment", lit(0))
    standardised = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_metrics, moments)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(*standardised)))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def churn_scores(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a buyer in the year before ``cutoff`` buys nothing in the next.

    The model is trained on all earlier years, whose labels were fully observed by ``cutoff``.
    Features cover each customer's full history and count distinct order and payment days, so a
    burst of orders on one day does not inflate frequency. ``churned`` is the observed outcome,
    limited to the available data, and is included for evaluation.
    """
    buyers = checkpoint(_buyers_by_year(open_star(spark, source), cutoff))
    probability = fit_probability(
        buyers.filter("year < -1"), _churn_features(), "churned"
    )
    return buyers.filter("year = -1").select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _buyers_by_year(star: Star, cutoff: date) -> DataFrame:
    """Build a year-end snapshot of each year's buyers. Year 0 starts on ``cutoff``."""
    events = union_all(
        df.select("customer_key", "date", lit(is_order).alias("is_order"))
        for df, is_order in ((star.order_totals(), True), (star.payments, False))
    )
    order_date = when(col("is_order"), col("date"))
    yearly_activity = (
        events.distinct()
        .join(star.customers.select("customer_key", "customer_id"), "customer_key")
        .groupBy(
            "customer_id", floor(months_between("date", lit(cutoff)) / 12).alias("year")
        )
        .agg(
            count_if("is_order").alias("order_days"),
            count("*").alias("events"),
            F.min(order_date).alias("first"),
            F.max(order_date).alias("last"),
        )
    )
    window = Window.partitionBy("customer_id").orderBy("year")
    snapshot_date = add_months(lit(cutoff), (12 * col("year") + 12).cast("int"))
    return yearly_activity.withColumns(
        {
            "recency": datediff(snapshot_date, "last"),
            "span": datediff("last", "first"),
            "order_days_ever": F.sum("order_days").over(window),
            "events_ever": F.sum("events").over(window),
            "span_ever": datediff("last", F.min("first").over(window)),
            "churned": zeroifnull(F.sum("order_days").over(window.rangeBetween(1, 1)))
            == 0,
        }
    ).filter("order_days > 0 AND year < 0")


def _churn_features() -> list[Column]:
    """Build the churn features: recency, frequency, expected orders since the last one at the
    historical order rate, and the ratio of order days to order and payment days."""
    recency = col("recency")
    recent_rate = col("order_days") / (col("span") + _PACE_PADDING_DAYS)
    lifetime_rate = col("order_days_ever") / (col("span_ever") + _PACE_PADDING_DAYS)
    skewed = [
        recency,
        col("order_days"),
        recency * recent_rate,
        recency * lifetime_rate,
        365 * lifetime_rate,
    ]
    return [recency, *map(log1p, skewed), col("order_days_ever") / col("events_ever")]
