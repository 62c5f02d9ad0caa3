"""Per-group ridge regression computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group, minimizing squared error plus ``penalty`` times the squared coefficients.

    Returns ``observations``, the unpenalized ``intercept``, ``squared_error`` (residual sum of squares),
    ``variation`` (total sum of squares), ``<name>_mean`` for the features and target and, per feature,
    ``<name>_coef`` and ``<name>_spread`` (the coefficient's variance per unit of error variance).
    ``penalty`` must be positive.

    Each group is reduced to its means and covariances, which support map-side aggregation, so group size
    is not a concern. The sweep operator (Goodnight, 1979) then solves each group's normal equations in place.
    """
    columns = [*features, target]
    target_index = len(features)

    def penalized_moment(col_a: str, col_b: str) -> Column:
        ridge_term = penalty if col_a == col_b != target else 0.0
        return F.covar_pop(*sorted((col_a, col_b))) * F.count("*") + ridge_term

    moments = df.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        *(F.avg(name).alias(f"{name}_mean") for name in columns),
        F.array(
            *(
                F.array(*(penalized_moment(col_a, col_b) for col_b in columns))
                for col_a in columns
            )
        ).alias("moments"),
    )
    solved = moments.withColumn(
        "swept",
        F.aggregate(
            F.lit(list(range(target_index))), F.col("moments"), _apply_sweep_operator
        ),
    )

    swept = F.col("swept")
    coefs = {name: swept[index][target_index] for index, name in enumerate(features)}
    intercept = F.col(f"{target}_mean") - sum(
        coef * F.col(f"{name}_mean") for name, coef in coefs.items()
    )
    squared_error = swept[target_index][target_index] - penalty * sum(
        coef * coef for coef in coefs.values()
    )
    return solved.select(
        *keys,
        "observations",
        intercept.alias("intercept"),
        F.greatest(squared_error, F.lit(0.0)).alias("squared_error"),
        F.col("moments")[target_index][target_index].alias("variation"),
        *(f"{name}_mean" for name in columns),
        *(coef.alias(f"{name}_coef") for name, coef in coefs.items()),
        *(
            (-swept[index][index]).alias(f"{name}_spread")
            for index, name in enumerate(features)
        ),
    )


def _apply_sweep_operator(matrix: Column, pivot: Column) -> Column:
    def sweep_row(row: Column, row_index: Column) -> Column:
        def sweep_cell(value: Column, col_index: Column) -> Column:
            return (
                F.when((row_index == pivot) & (col_index == pivot), -1 / value)
                .when(
                    (row_index == pivot) | (col_index == pivot),
                    value / matrix[pivot][pivot],
                )
                .otherwise(
                    value - row[pivot] * matrix[pivot][col_index] / matrix[pivot][pivot]
                )
            )

        return F.transform(row, sweep_cell)

    return F.transform(matrix, sweep_row)
