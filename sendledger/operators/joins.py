"""Null-safe, skew-tolerant join helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``.

    Also use this to join to an aggregate grouped by the same keys. A plain join would reuse the
    aggregate's partitioning, and adaptive query execution splits a skewed partition only if both
    sides come directly from a shuffle, as they do with null-safe keys.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving the whole group into one task, as a window would.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    # Every row has a match. The left join only stops Spark from broadcasting df instead of the aggregates.
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys, "left")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
