"""One-month-ahead revenue forecasts for active tracking codes."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import sum_or_zero
from sendledger.sources.scratch import materialize

_LAGS = range(1, 7)
_ACTIVE_MONTHS = 3
_REG_PARAM = 0.02


def forecast_code_revenue(sales_df: DataFrame, target_month: date) -> DataFrame:
    """Forecast ``target_month`` revenue from ``sales_monthly`` for each code with sales in the prior three months.

    Most codes are active for only a few months, too few for a per-code model, so one pooled autoregression
    on log revenue and orders is fitted across all codes and earlier months. If there is no training data,
    the forecast falls back to the previous month's revenue.
    """
    lagged_df = materialize(_add_lag_columns(sales_df, target_month))
    train_df = lagged_df.filter(F.col("month") < target_month)
    scoring_df = lagged_df.filter(F.col("month") == target_month)

    max_log_revenue = train_df.agg(F.max(_clipped_log1p("revenue_0"))).first()[0]
    if max_log_revenue is None:
        predictions_df = scoring_df.withColumn(
            "prediction", _clipped_log1p("revenue_1")
        )
    else:
        labelled_df = _add_features(train_df).withColumn(
            "label", _clipped_log1p("revenue_0")
        )
        model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(labelled_df)
        clipped_prediction = F.greatest(
            F.least("prediction", F.lit(max_log_revenue)), F.lit(0.0)
        )
        predictions_df = model.transform(_add_features(scoring_df)).withColumn(
            "prediction", clipped_prediction
        )
    return predictions_df.select(
        "tracking_code",
        F.col("revenue_1").alias("previous_revenue"),
        F.col("revenue_0").alias("actual_revenue"),
        F.expm1("prediction").alias("predicted_revenue"),
    )


def _add_lag_columns(sales_df: DataFrame, target_month: date) -> DataFrame:
    """Return one row per tracking code and active month, with current and lagged revenue and orders."""
    lag = F.col("lag")
    return (
        sales_df.filter(
            F.col("tracking_code").isNotNull() & (F.col("month") <= target_month)
        )
        .withColumn("lag", F.explode(F.lit([0, *_LAGS])))
        .withColumn("month", F.add_months("month", lag))
        .filter(F.col("month") <= target_month)
        .groupBy("tracking_code", "month")
        .agg(
            F.bool_or(lag.between(1, _ACTIVE_MONTHS)).alias("is_active"),
            *(
                sum_or_zero(F.when(lag == months, F.col(name))).alias(
                    f"{name}_{months}"
                )
                for name in ("revenue", "orders")
                for months in (0, *_LAGS)
            ),
        )
        .filter("is_active")
    )


def _add_features(lagged_df: DataFrame) -> DataFrame:
    has_sales = {
        months: (F.col(f"revenue_{months}") > 0).cast("double") for months in _LAGS
    }
    # Sales in two or more months indicate subscribers, so last month's revenue is more predictive than for a one-off.
    is_recurring = (sum(has_sales.values()) > 1).cast("double")
    features = {
        "_repeats": is_recurring,
        "_repeating_revenue": is_recurring * _clipped_log1p("revenue_1"),
    }
    for months in _LAGS:
        features[f"_sold_{months}"] = has_sales[months]
        features[f"_revenue_{months}"] = _clipped_log1p(f"revenue_{months}")
        features[f"_orders_{months}"] = _clipped_log1p(f"orders_{months}")
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        lagged_df.withColumns(features)
    )


def _clipped_log1p(column: str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))
