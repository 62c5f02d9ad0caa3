"""Row numbers, running totals and lag/lead values for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.functions.numbers import coalesce_zero, plus
from sendledger.operators.joins import null_safe_join
from sendledger.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


def partitioned_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute ordered window functions per group, splitting large groups across tasks.

    Adds a one-based ``position``, the exact ``running_<name>`` and ``total_<name>`` for each non-null
    column in ``totals``, and ``previous_<name>`` and ``next_<name>`` for each column in ``neighbours``.
    ``order_by`` must have no ties within a group.

    The input is range-partitioned into slices of similar size and each slice is scanned independently.
    Groups that span a slice boundary are then corrected with carry values from their other slices.
    """
    sliced = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream steps the same slices.
    scanned = materialize(_scan_slices(sliced, keys, order_by, totals, neighbours))
    # Each boundary splits at most one group, so there are at most two carry rows per slice.
    carries = F.broadcast(_compute_slice_carries(scanned, keys, totals, neighbours))

    carry = F.col(_CARRY_COLUMN)
    corrected = {"position": F.col("position") + coalesce_zero(carry["position"])}
    for name in totals:
        corrected[f"running_{name}"] = plus(
            F.col(f"running_{name}"), coalesce_zero(carry[f"{name}_before"])
        )
        corrected[f"total_{name}"] = F.coalesce(carry[f"total_{name}"], f"total_{name}")
    for name in neighbours:
        for neighbour_col in (f"previous_{name}", f"next_{name}"):
            corrected[neighbour_col] = F.coalesce(neighbour_col, carry[neighbour_col])[
                name
            ]
    return (
        null_safe_join(scanned, carries, [*keys, _SLICE_COLUMN], "left")
        .withColumns(corrected)
        .drop(_SLICE_COLUMN, _CARRY_COLUMN)
    )


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN)
    ordered_window = slice_window.orderBy(*order_by)
    columns = {"position": F.row_number().over(ordered_window).cast("bigint")}
    for name in totals:
        columns[f"running_{name}"] = F.sum(name).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        columns[f"total_{name}"] = F.sum(name).over(slice_window)
    # Wrap lag/lead values in structs to distinguish a null value from a slice boundary.
    for name in neighbours:
        columns[f"previous_{name}"] = F.lag(F.struct(name)).over(ordered_window)
        columns[f"next_{name}"] = F.lead(F.struct(name)).over(ordered_window)
    return sliced.withColumns(columns)


def _compute_slice_carries(
    scanned: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    if keys:
        # A group that spans a boundary is the first group of the next slice, so only those groups need aggregating.
        first_keys = (
            scanned.groupBy(_SLICE_COLUMN)
            .agg(F.min(F.struct(*keys)).alias("_opener"))
            .select("_opener")
        )
        scanned = scanned.join(
            F.broadcast(first_keys), F.struct(*keys) == F.col("_opener"), "left_semi"
        )
    slice_summaries = scanned.groupBy(*keys, _SLICE_COLUMN).agg(
        F.count("*").alias("_rows"),
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.min_by(F.struct(name), "position").alias(f"first_{name}")
            for name in neighbours
        ),
        *(
            F.max_by(F.struct(name), "position").alias(f"last_{name}")
            for name in neighbours
        ),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(_SLICE_COLUMN)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(
        F.count("*").over(group_window).alias("slices"),
        F.sum("_rows").over(preceding_window).alias("position"),
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in totals
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in totals),
        *(
            F.lag(f"last_{name}").over(ordered_window).alias(f"previous_{name}")
            for name in neighbours
        ),
        *(
            F.lead(f"first_{name}").over(ordered_window).alias(f"next_{name}")
            for name in neighbours
        ),
    )
    return slice_summaries.select(
        *keys, _SLICE_COLUMN, carry.alias(_CARRY_COLUMN)
    ).filter(F.col(_CARRY_COLUMN)["slices"] > 1)
