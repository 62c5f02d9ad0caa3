"""Match sales to web orders.

A sale matches a web order on either its purchase order or its reference. Spark would plan that
``OR`` condition as a nested loop join, so every operator here uses equi-joins only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dimensions import MIN_ORDER_ID_LENGTH
from sendledger.functions.numbers import coalesce_zero
from sendledger.operators.sales import SALE_KEY

ORDER_PAIR = ["main_order", "side_order"]

# Null, empty and one-character ids appear on a third of all sales, so each is salted across this many buckets.
_PLACEHOLDER_SALT_BUCKETS = 64


def explode_order_ids(sales: DataFrame) -> DataFrame:
    """Return one row per sale and distinct non-null purchase order or reference, as ``order_id``."""
    order_id = F.explode(F.array("purchase_order", _reference_if_distinct()))
    return sales.withColumn("order_id", order_id).filter(F.col("order_id").isNotNull())


def match_sales(
    sales: DataFrame, order_map: DataFrame, order_salt_buckets: int = 1
) -> DataFrame:
    """Return one row per sale and matching order map row. Unmatched sales are dropped.

    ``order_salt_buckets`` salts every real order id across that many keys, for joins without adaptive execution.
    """
    exploded = explode_order_ids(_with_salt_seed(sales, order_salt_buckets))
    return _join_orders(
        exploded, F.col("order_id"), order_map, "inner", order_salt_buckets
    ).drop("web_order", "_lot")


def attribute_sales(sales: DataFrame, order_map: DataFrame) -> DataFrame:
    """Match sales like ``match_sales``, but keep each unmatched sale as one row with a null order id and code."""
    web_orders = order_map.select("order_id").distinct()
    with_reference_match = _join_orders(
        _with_salt_seed(sales), _reference_if_distinct(), web_orders, "left"
    )
    with_reference_match = with_reference_match.withColumnRenamed(
        "web_order", "_fitting"
    )
    # If the reference has no match, the purchase order row is kept even when unmatched, so the sale is not lost.
    reference_unmatched = F.col("_fitting").isNull()
    candidate_ids = F.when(reference_unmatched, F.array("purchase_order")).otherwise(
        F.array("purchase_order", "reference")
    )
    return (
        _join_orders(
            with_reference_match.withColumn("_id", F.explode(candidate_ids)),
            F.col("_id"),
            order_map,
            "left",
        )
        .filter(F.col("web_order").isNotNull() | reference_unmatched)
        .select(*sales.columns, F.col("web_order").alias("order_id"), "tracking_code")
    )


def with_web_orders(sales: DataFrame, order_map: DataFrame) -> DataFrame:
    """Add the web orders that each sale matches, without changing the row count.

    ``main_order`` is the one with more tracking codes and ``side_order`` the other; each is null if there
    is no such order. ``main_codes`` and ``side_codes`` are their row counts in the order map.
    """
    code_counts = order_map.groupBy("order_id").agg(F.count("*").alias("_codes"))
    order_match = F.struct(
        coalesce_zero("_codes").alias("codes"), F.col("web_order").alias("order_id")
    )
    matched = _with_salt_seed(sales)
    for name, sale_order_id in (
        ("_own", F.col("purchase_order")),
        ("_cited", _reference_if_distinct()),
    ):
        matched = (
            _join_orders(matched, sale_order_id, code_counts, "left")
            .withColumn(name, order_match)
            .drop("web_order", "_codes")
        )
    main = F.greatest("_own", "_cited")
    side = F.least("_own", "_cited")
    return matched.select(
        *sales.columns,
        main["order_id"].alias("main_order"),
        main["codes"].alias("main_codes"),
        side["order_id"].alias("side_order"),
        side["codes"].alias("side_codes"),
    )


def side_order_exclusive_codes(
    matched_sales: DataFrame, order_map: DataFrame
) -> DataFrame:
    """For each order pair from ``with_web_orders``, return the side order's codes that the main order lacks."""
    return (
        matched_sales.select(*ORDER_PAIR)
        .distinct()
        .join(order_map.withColumnRenamed("order_id", "side_order"), "side_order")
        .join(
            order_map.withColumnRenamed("order_id", "main_order"),
            ["main_order", "tracking_code"],
            "left_anti",
        )
    )


def _reference_if_distinct() -> Column:
    """Return the reference, or null if it equals the purchase order."""
    return F.when(
        ~F.col("reference").eqNullSafe(F.col("purchase_order")), F.col("reference")
    )


def _with_salt_seed(sales: DataFrame, order_salt_buckets: int = 1) -> DataFrame:
    """Add a small integer seed for deriving salts, so that joins need not carry the full sale key."""
    return sales.withColumn(
        "_lot",
        F.pmod(
            F.hash(*SALE_KEY), F.lit(_PLACEHOLDER_SALT_BUCKETS * order_salt_buckets)
        ),
    )


def _join_orders(
    sales: DataFrame,
    sale_order_id: Column,
    orders: DataFrame,
    how: str,
    order_salt_buckets: int = 1,
) -> DataFrame:
    """Join sales from ``_with_salt_seed`` to ``orders`` on ``sale_order_id``, adding the matched id as ``web_order``.

    By default only placeholder ids are salted, so real orders are never replicated. If a real order is a hot key,
    adaptive execution splits the skewed partition, since both sides come directly from a shuffle.
    """

    def salt_bucket_count(order_id: Column) -> Column:
        return F.when(
            F.length(order_id) >= MIN_ORDER_ID_LENGTH, order_salt_buckets
        ).otherwise(_PLACEHOLDER_SALT_BUCKETS)

    # Order ids share long prefixes and sort slowly, so the first join key is a hash combined with the salt.
    # The hash is truncated to two bytes because random bytes do not compress in a shuffle.
    def salted_key(order_id: Column, salt: Column) -> Column:
        return F.xxhash64(order_id).bitwiseAND(0xFFFF).cast("int").bitwiseXOR(salt)

    order_id = F.col("order_id")
    salted_orders = (
        orders.filter(order_id.isNotNull())
        .withColumn(
            "_order_key",
            F.explode(F.sequence(F.lit(0), salt_bucket_count(order_id) - 1)),
        )
        .withColumn("_order_key", salted_key(order_id, F.col("_order_key")))
        .withColumnRenamed("order_id", "web_order")
    )
    salted_sales = sales.withColumn(
        "_sale_key",
        salted_key(sale_order_id, F.pmod("_lot", salt_bucket_count(sale_order_id))),
    )
    join_condition = [
        F.col("_sale_key") == F.col("_order_key"),
        sale_order_id == F.col("web_order"),
    ]
    return salted_sales.join(salted_orders, join_condition, how).drop(
        "_sale_key", "_order_key"
    )
