"""A stored table that always holds the newest upload of each CRM send."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendledger.operators.cleaning import align_to_month
from sendledger.operators.crm import apply_uploads, add_upload_tracking_codes
from sendledger.sources.schemas import STORED_UPLOADS_SCHEMA
from sendledger.sources.tables import PartitionedTable


def merge_uploads(crm_uploads: DataFrame, path: str) -> None:
    """Upsert a batch of raw uploads. Batches may arrive out of order or be replayed.

    All rows of an upload must be in the same batch, as later rows with the same timestamp are treated as duplicates.
    Only the send-month partitions affected by the batch are read and rewritten.
    """
    batch = align_to_month(add_upload_tracking_codes(crm_uploads))
    # The upsert is idempotent, so the batch ID does not need to be stable across retries.
    _get_uploads_table(crm_uploads.sparkSession, path).merge(
        batch, apply_uploads, batch_id=secrets.randbits(63)
    )


def read_stored_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The newest uploads of all batches merged so far."""
    return _get_uploads_table(spark, path).read().drop("month")


def split_into_batches(crm_uploads: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog on upload date boundaries into batches of similar size, oldest first.

    Rows with a null timestamp go into the first batch.
    """
    uploaded_at = F.col("uploaded_at")
    upload_days = crm_uploads.select(F.unix_date(uploaded_at.cast("date")).alias("day"))
    boundaries = upload_days.approxQuantile(
        "day", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batches, remaining = [], crm_uploads
    for day in boundaries:
        cutoff = F.date_from_unix_date(F.lit(int(day))).cast("timestamp_ntz")
        batches.append(remaining.filter(uploaded_at.isNull() | (uploaded_at < cutoff)))
        remaining = crm_uploads.filter(uploaded_at >= cutoff)
    return [*batches, remaining]


def _get_uploads_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, STORED_UPLOADS_SCHEMA, "month")
