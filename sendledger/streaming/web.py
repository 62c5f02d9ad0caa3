"""Streaming jobs that incrementally maintain tables derived from web traffic."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dates import truncate_to_month
from sendledger.operators.cleaning import normalize_tracking_codes
from sendledger.operators.joins import null_safe_join
from sendledger.operators.web import merge_waves, one_day_waves, web_monthly
from sendledger.sources.scratch import materialize
from sendledger.sources.tables import AppendTable, PartitionedTable
from sendledger.streaming.job import StreamJob, is_new_key, with_batch_time


def web_monthly_job(web_traffic: DataFrame, folder: str) -> StreamJob:
    """Maintain visits and unsubscribes per tracking code and month in ``<folder>/web_monthly``.

    Running totals are kept in Spark's state store, and each batch upserts the totals it changed.
    """
    totals = web_monthly(web_traffic)
    table = PartitionedTable(
        totals.sparkSession, f"{folder}/web_monthly", totals.schema, "month"
    )

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return null_safe_join(
            existing, updates, ["tracking_code", "month"], "left_anti"
        ).unionByName(updates)

    return StreamJob(
        totals,
        folder,
        lambda updates, batch_id: table.merge(updates, upsert, batch_id),
        table.read,
    )


def order_map_job(web_traffic: DataFrame, folder: str) -> StreamJob:
    """Append each (order ID, tracking code) pair to ``<folder>/order_map`` when it is first seen."""
    new_pairs = (
        with_batch_time(normalize_tracking_codes(web_traffic))
        .groupBy("order_id", "tracking_code")
        .agg(is_new_key().alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table = AppendTable(new_pairs.sparkSession, f"{folder}/order_map", new_pairs.schema)
    return StreamJob(new_pairs, folder, table.append, table.read)


def traffic_waves_job(
    web_traffic: DataFrame, folder: str, max_gap_days: int = 7
) -> StreamJob:
    """Sessionize traffic by tracking code into waves in ``<folder>/traffic_waves``, including open waves.

    A late row can bridge two existing waves of any age, which a session window cannot emit as an update.
    Instead, each batch is aggregated by day and merged with the existing waves within ``max_gap_days``.
    The table is partitioned by each wave's end month, so earlier partitions are pruned and only those
    with a changed wave are rewritten.
    """

    def with_month(waves: DataFrame) -> DataFrame:
        return waves.withColumn("month", truncate_to_month("last_day"))

    def merge_batch(
        batch_df: DataFrame, existing: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        daily_waves = materialize(one_day_waves(batch_df))
        min_month = daily_waves.agg(
            truncate_to_month(F.min("first_day") - max_gap_days)
        ).first()[0]
        batch_days = daily_waves.select(
            F.col("tracking_code").alias("code"), F.col("first_day").alias("day")
        )
        within_gap = F.col("day").between(
            F.col("first_day") - max_gap_days, F.col("last_day") + max_gap_days
        )
        recent = existing.filter(F.col("month") >= F.lit(min_month))
        affected = materialize(
            recent.join(
                batch_days,
                [F.col("code") == F.col("tracking_code"), within_gap],
                "left_semi",
            )
        )
        return affected, with_month(
            merge_waves(affected.drop("month").unionByName(daily_waves), max_gap_days)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.revise(partial(merge_batch, batch_df), batch_id)

    schema = with_month(one_day_waves(web_traffic)).schema
    table = PartitionedTable(
        web_traffic.sparkSession, f"{folder}/traffic_waves", schema, "month"
    )
    return StreamJob(
        web_traffic.drop("order_id"),
        folder,
        write_batch,
        lambda: table.read().drop("month"),
    )
