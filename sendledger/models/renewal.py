"""Predict the renewal probability of new subscriptions."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.functions.numbers import sum_or_zero
from sendledger.operators.sales import is_sold
from sendledger.sources.scratch import materialize

_NUM_HASHED_FEATURES = 4096
_REG_PARAM = 0.02
_MAX_ITERATIONS = 20


def predict_renewal(
    lines: DataFrame, score_from: date, last_day: date, horizon_days: int = 100
) -> DataFrame:
    """Score subscriptions starting on or after ``score_from`` with a logistic regression trained on earlier ones.

    ``renewed`` indicates whether another order referenced the subscription within ``horizon_days``; it is
    null if that period extends past ``last_day``. The only features are the organization, the segment and
    the value of the first day's lines.
    """
    subscriptions = materialize(
        _build_labelled_subscriptions(lines, horizon_days, last_day)
    )
    training_df = subscriptions.filter(
        (F.col("start_date") < score_from) & F.col("renewed").isNotNull()
    )
    scoring_df = subscriptions.filter(F.col("start_date") >= score_from)

    training_count, renewed_count = training_df.agg(
        F.count("*"), F.count_if("renewed")
    ).first()
    if renewed_count in (0, training_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed renewal rate.
        scored_df = scoring_df.withColumn(
            "probability", F.lit((renewed_count + 1) / (training_count + 2))
        )
    else:
        hasher = FeatureHasher(
            inputCols=["org", "segment_id", "log_value", "is_free"],
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        examples = hasher.transform(training_df).withColumn(
            "label", F.col("renewed").cast("double")
        )
        model = LogisticRegression(regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS).fit(
            examples
        )
        scored_df = model.transform(hasher.transform(scoring_df)).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.select("purchase_order", "start_date", "renewed", "probability")


def _build_labelled_subscriptions(
    lines: DataFrame, horizon_days: int, last_day: date
) -> DataFrame:
    is_initial_order = F.col("purchase_order") == F.col("reference")

    def initial_order_value(column: str) -> Column:
        return F.when(is_initial_order, F.col(column))

    # Aggregate to one row per referenced order and day, so the date range bounds each window partition.
    daily_activity = (
        lines.filter(
            is_sold() & F.col("sale_date").isNotNull() & (F.col("reference") != "")
        )
        .groupBy("reference", "sale_date")
        .agg(
            F.bool_or(is_initial_order).alias("starts"),
            F.bool_or(~is_initial_order).alias("renews"),
            F.min(initial_order_value("org")).alias("org"),
            F.min(initial_order_value("segment_id")).alias("segment_id"),
            sum_or_zero(initial_order_value("net")).cast("double").alias("value"),
        )
    )
    order_window = Window.partitionBy("reference").orderBy(F.unix_date("sale_date"))
    is_first = F.col("starts") & (F.count_if("starts").over(order_window) == 1)
    is_renewed = (
        F.count_if("renews").over(order_window.rangeBetween(1, horizon_days)) > 0
    )
    has_full_horizon = F.col("sale_date") <= last_day - timedelta(days=horizon_days)
    return (
        daily_activity.withColumns(
            {"is_first": is_first, "renewed": F.when(has_full_horizon, is_renewed)}
        )
        .filter("is_first")
        .select(
            F.col("reference").alias("purchase_order"),
            F.col("sale_date").alias("start_date"),
            "renewed",
            "org",
            "segment_id",
            F.log1p(F.greatest("value", F.lit(0.0))).alias("log_value"),
            (F.col("value") <= 0).alias("is_free"),
        )
    )
