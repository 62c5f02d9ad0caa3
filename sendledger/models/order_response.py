"""Model a tracking code's monthly orders as a function of deliveries, opens and clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import coalesce_zero
from sendledger.models.regression import fit_ridge_by_group

# Maps each feature name to its source column.
_FEATURE_COLUMNS = {
    "delivered": "delivered",
    "opened": "unique_opened",
    "click": "unique_click",
}
_ZERO_TOLERANCE = 1e-6


def fit_order_response_model(facts: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per country, a ridge fit of ``ln(1 + orders)`` on ``ln(1 + counter)`` over same-month facts.

    With logarithms on both sides, a coefficient reads as an elasticity.
    """
    valid_facts = facts.filter(F.col("tracking_code").isNotNull())
    for source_col in _FEATURE_COLUMNS.values():
        valid_facts = valid_facts.filter(F.col(source_col) >= 0)
    training_df = valid_facts.select(
        "country",
        F.log1p(coalesce_zero("orders")).alias("orders"),
        *(
            F.log1p(source_col).alias(name)
            for name, source_col in _FEATURE_COLUMNS.items()
        ),
    )
    fits = fit_ridge_by_group(
        training_df, ["country"], list(_FEATURE_COLUMNS), "orders", penalty
    ).withColumn("rmse", F.sqrt(F.col("squared_error") / F.col("observations")))
    result_cols = ("intercept", *(f"{name}_coef" for name in _FEATURE_COLUMNS), "rmse")
    return fits.select(
        "country",
        "observations",
        *(_snap_to_zero(F.col(name)).alias(name) for name in result_cols),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
