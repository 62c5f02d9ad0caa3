"""Skew handling for exact per-code totals when an order ID maps to many tracking codes (a "wide" order).

A placeholder such as the empty ID can map to most web tracking codes and appear on a third of all
sales. The aggregated output is small, but joining every such sale to every code is prohibitively
expensive. Each wide order is therefore matched once, and its sales are pre-aggregated before being
joined to its codes.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import sum_or_zero
from sendledger.operators.joins import null_safe_join, union_by_name
from sendledger.sources.scratch import materialize

MAX_NARROW_CODES = 64

_COVER_KEY = ("widest", "combination")


class SplitOrderMap(NamedTuple):
    """An order map split by the number of tracking codes per order.

    ``narrow`` is the order map with each wide order collapsed to a single row with a null code.
    ``wide`` holds the original rows of the wide orders, or is ``None`` if there are none.
    """

    narrow: DataFrame
    wide: DataFrame | None


def split_wide_orders(
    order_map: DataFrame, max_codes: int = MAX_NARROW_CODES
) -> SplitOrderMap:
    """Split out orders with more than ``max_codes`` codes. The map should be materialized and have no null IDs."""
    wide_ids = (
        order_map.groupBy("order_id")
        .count()
        .filter(F.col("count") > max_codes)
        .select("order_id")
    )
    if wide_ids.count() == 0:
        return SplitOrderMap(order_map, None)
    wide_ids = materialize(wide_ids)
    narrow_map = union_by_name(
        order_map.join(wide_ids, "order_id", "left_anti"), wide_ids
    )
    return SplitOrderMap(
        narrow_map, materialize(order_map.join(wide_ids, "order_id", "left_semi"))
    )


def expand_wide_orders(
    matches: DataFrame,
    wide_map: DataFrame | None,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Expand narrow-map matches so that totals by code and ``group_cols`` equal those from the full order map.

    Sum ``sum_cols`` directly and count invoices with ``distinct_invoices``. Invoice counts are pre-aggregated
    into ``counted``: per widest order for that order's codes, and per combination of wide orders for the
    additional codes from an invoice's other wide orders. To avoid double counting, ``invoice`` is populated
    only for narrow-order codes that neither count covers.
    """
    if wide_map is None:
        return matches.withColumn("counted", F.lit(0))
    invoice_key = [*group_cols, "invoice"]
    code_counts = materialize(
        wide_map.groupBy("order_id").agg(F.count("*").alias("codes"))
    )
    matches_with_counts = materialize(
        matches.select(*invoice_key, *sum_cols, "order_id", "tracking_code").join(
            code_counts, "order_id", "left"
        )
    )
    is_wide = F.col("codes").isNotNull()

    invoice_orders = (
        matches_with_counts.filter(is_wide & F.col("invoice").isNotNull())
        .select(*invoice_key, "order_id", "codes")
        .distinct()
    )
    widest_order = F.max_by("order_id", F.struct("codes", "order_id")).alias("widest")
    invoices = materialize(
        invoice_orders.groupBy(*invoice_key).agg(
            widest_order, _set_digest("order_id").alias("combination")
        )
    )
    widest_codes = wide_map.withColumnRenamed("order_id", "widest")
    other_orders = (
        null_safe_join(invoice_orders, invoices, invoice_key)
        .filter("order_id != widest")
        .select(*_COVER_KEY, "order_id")
        .distinct()
    )
    extra_codes = null_safe_join(
        other_orders.join(wide_map, "order_id"),
        widest_codes,
        ["widest", "tracking_code"],
        "left_anti",
    )
    codes_by_key = dict(
        zip(
            _COVER_KEY,
            (
                widest_codes,
                materialize(
                    extra_codes.select("combination", "tracking_code").distinct()
                ),
            ),
        )
    )

    order_totals = (
        matches_with_counts.filter(is_wide)
        .groupBy(*group_cols, "order_id")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    aggregates = [order_totals.join(wide_map, "order_id")]
    narrow_matches = null_safe_join(
        matches_with_counts.filter(~is_wide), invoices, invoice_key, "left"
    )
    for join_key, codes in codes_by_key.items():
        aggregates.append(
            invoices.groupBy(*group_cols, join_key)
            .agg(F.count("*").alias("counted"))
            .join(codes, join_key)
        )
        flagged = null_safe_join(
            narrow_matches,
            codes.withColumn("covered", F.lit(True)),
            [join_key, "tracking_code"],
            "left",
        )
        narrow_matches = flagged.withColumn(
            "invoice", F.when(F.col("covered").isNull(), F.col("invoice"))
        ).drop("covered")
    return union_by_name(*aggregates, narrow_matches).select(
        *invoice_key, "tracking_code", *sum_cols, "counted"
    )


def distinct_invoices() -> Column:
    """Return an aggregate expression that counts distinct invoices in the output of ``expand_wide_orders``."""
    return F.count_distinct("invoice") + sum_or_zero("counted")


def _set_digest(column: str) -> Column:
    """Aggregate distinct values into an order-independent 128-bit hash without collecting them."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(2)))
