"""Product category imputation, using naive Bayes implemented as joins and aggregations.

The model consists only of counts, so a product's own contribution can be subtracted from them. This
gives leave-one-out predictions for all labelled products in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    lower,
    max_by,
    nullif,
    split,
    struct,
    transform,
)

from starmart.operators.joins import lookup_join
from starmart.reports.star import open_star
from starmart.schemas import UNKNOWN_TEXT
from starmart.scratch import materialize
from starmart.sources.extracts import Source

# Pseudo-count, in products, that smooths each category's feature frequencies towards global ones.
SMOOTHING = 2.0
PRICE_BANDS_PER_DOUBLING = 2
# Every product has this feature, so it gets a prediction even if all its other features are unseen.
_BIAS_FEATURE = "product"


def product_category_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every product's category from its name, supplier and price.

    ``known_category`` is null for products without a listed category, which are the ones to
    impute. Labelled products get leave-one-out predictions, so their agreement with
    ``known_category`` estimates the accuracy of the imputation.
    """
    products = materialize(
        open_star(spark, source).catalogue.select(
            "product_id",
            col("category_id").alias("known_category"),
            _features().alias("all"),
        )
    )
    features = products.withColumn("feature", explode("all")).drop("all")
    feature_counts = lookup_join(
        features, materialize(_count_features(features)), "feature", "inner"
    )
    labelled_count = products.filter(isnotnull("known_category")).count()
    best_label = max_by("label", struct("score", "label")).alias("predicted_category")
    predictions = (
        _score_labels(feature_counts, labelled_count)
        .groupBy("product_id")
        .agg(best_label)
    )
    return products.drop("all").join(predictions, "product_id", "left")


def _features() -> Column:
    """Build an array of distinct features: name tokens, bias, supplier and log price band."""
    name, supplier = (
        nullif(column, lit(UNKNOWN_TEXT)) for column in ("name", "supplier")
    )
    words = transform(split(lower(name), " "), lambda word: concat(lit("word:"), word))
    price_band = floor(log2("sale_price") * PRICE_BANDS_PER_DOUBLING)
    other_features = array(
        lit(_BIAS_FEATURE),
        concat(lit("supplier:"), supplier),
        concat(lit("price:"), price_band),
    )
    return array_compact(array_union(coalesce(words, array()), other_features))


def _count_features(features: DataFrame) -> DataFrame:
    """Compute joint and marginal counts of labelled products for each (feature, label) pair."""
    joint_counts = (
        features.filter(isnotnull("known_category"))
        .groupBy("feature", col("known_category").alias("label"))
        .agg(count("*").alias("with_both"))
    )
    label_counts = joint_counts.filter(col("feature") == _BIAS_FEATURE).selectExpr(
        "label", "with_both AS with_label"
    )
    feature_count = F.sum("with_both").over(Window.partitionBy("feature"))
    return lookup_join(
        joint_counts.withColumn("with_feature", feature_count), label_counts, "label"
    )


def _score_labels(feature_counts: DataFrame, labelled_count: int) -> DataFrame:
    """Compute the log posterior ``score`` per product and label, up to a per-product constant.

    ``feature_counts`` contains only observed (feature, label) pairs. Every feature therefore incurs
    the label's unseen-feature penalty, and features observed with the label add a ``gain``.
    """
    is_labelled = isnotnull("known_category").cast("int")
    is_own_label = equal_null("known_category", "label").cast("int")
    leave_one_out_counts = feature_counts.withColumns(
        {
            "with_both": col("with_both") - is_own_label,
            "with_label": col("with_label") - is_own_label,
            "with_feature": col("with_feature") - is_labelled,
        }
    )
    overall_rate = col("with_feature") / (labelled_count - is_labelled)
    label_stats = (
        leave_one_out_counts.filter("with_feature > 0 AND with_label > 0")
        .groupBy("product_id", "label", "with_label")
        .agg(
            F.sum(log1p(col("with_both") / (SMOOTHING * overall_rate))).alias("gain"),
            F.sum(col("with_both") / col("with_feature")).alias("shares"),
        )
    )
    # A feature's shares sum to 1 across labels, so this counts features seen on other products.
    seen_feature_count = F.round(F.sum("shares").over(Window.partitionBy("product_id")))
    unseen_penalty = log1p(col("with_label") / SMOOTHING)
    score = log("with_label") - seen_feature_count * unseen_penalty + col("gain")
    # Round off floating-point summation error so that ties are broken deterministically by label.
    return label_stats.select("product_id", "label", F.round(score, 9).alias("score"))
