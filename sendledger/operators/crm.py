"""Select the latest CRM upload for each send and aggregate its counters.

A send is identified by its campaign, tracking code and raw send date. It is uploaded several times
as its counters are updated, with one row per audience cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendledger.functions.dates import read_send_day
from sendledger.functions.numbers import (
    minus,
    coalesce_zero,
    read_number,
    total,
    decimal_sum_or_zero,
)
from sendledger.operators.cleaning import (
    align_to_month,
    clean_delivery_labels,
    derive_tracking_codes,
)
from sendledger.operators.joins import null_safe_join, add_group_aggregates
from sendledger.operators.ordering import partitioned_prefix_scan
from sendledger.operators.partitioning import cluster_by
from sendledger.sources.schemas import CRM_COUNTERS

SEND_KEY = ("campaign", "tracking_code", "send_date")
MONTHLY_KEY = (
    "campaign",
    "execution_type",
    "delivery_label",
    "month",
    "tracking_code",
    "channel",
    "brand",
)


def add_upload_tracking_codes(crm_uploads: DataFrame) -> DataFrame:
    """Replace ``url`` with ``tracking_code`` in raw uploads, as the other operators in this module expect."""
    # The generator blocks predicate pushdown, which would copy the expensive parsing into every filter on the code.
    tracking_code = F.explode(F.array("tracking_code")).alias("tracking_code")
    return derive_tracking_codes(crm_uploads).select(
        *(tracking_code if name == "url" else name for name in crm_uploads.columns)
    )


def keep_latest_upload(
    uploads: DataFrame,
    keys: Sequence[str] = SEND_KEY,
    time: str = "uploaded_at",
    clustered: bool = False,
) -> DataFrame:
    """All rows of each send's newest upload, ties and repeats included. A null time is the oldest.

    Uploads that are already ``clustered`` by some of the keys are compared where they are, without a shuffle.
    """
    if clustered:
        with_latest_time = uploads.withColumn(
            "_newest", F.max(time).over(Window.partitionBy(*keys))
        )
    else:
        with_latest_time = add_group_aggregates(
            uploads, keys, F.max(time).alias("_newest")
        )
    return with_latest_time.filter(F.col(time).eqNullSafe(F.col("_newest"))).drop(
        "_newest"
    )


def apply_uploads(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored newest uploads after a batch: a send's rows give way only to a strictly newer upload."""

    def with_rank(uploads: DataFrame, wins_ties: bool) -> DataFrame:
        return uploads.withColumn(
            "_rank", F.struct("uploaded_at", F.lit(wins_ties).alias("wins_ties"))
        )

    return keep_latest_upload(
        with_rank(stored, True).unionByName(with_rank(batch, False)), time="_rank"
    ).drop("_rank")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``month``, clean ``delivery_label`` and parse the counters as numbers."""
    return _parse_label_and_counters(align_to_month(uploads))


def sum_counters(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact sums of the six CRM counters per key."""
    return df.groupBy(*keys).agg(*(total(name).alias(name) for name in CRM_COUNTERS))


def crm_monthly(uploads: DataFrame) -> DataFrame:
    """The counters of the newest uploads per campaign, label, code, month, channel and brand.

    The uploads of one campaign and code in one month meet in a task, which both picks the newest and sums them.
    """
    clustered = cluster_by(
        align_to_month(uploads), "campaign", "tracking_code", "month"
    )
    latest_uploads = keep_latest_upload(clustered, [*SEND_KEY, "month"], clustered=True)
    return sum_counters(_parse_label_and_counters(latest_uploads), MONTHLY_KEY)


def get_distinct_send_days(uploads: DataFrame) -> DataFrame:
    """Return the distinct combinations of campaign, tracking code and send day, excluding any with a null."""
    send_day = read_send_day(F.col("send_date")).alias("send_day")
    return uploads.select("campaign", "tracking_code", send_day).distinct().dropna()


def build_engagement_report(crm: DataFrame, web: DataFrame) -> DataFrame:
    """Aggregate ``crm_monthly`` counters and ``web_monthly`` traffic per month and upper-cased campaign.

    A tracking code's traffic counts once for each campaign that used it that month, even if several labels share it.
    """
    counters_by_code = sum_counters(
        crm.withColumn("campaign", F.upper("campaign")),
        ["month", "campaign", "tracking_code"],
    )
    join_keys = ["tracking_code", "month"]
    return (
        null_safe_join(
            counters_by_code, web.dropna(subset=join_keys), join_keys, "left"
        )
        .groupBy("month", "campaign")
        .agg(
            *(total(name).alias(name) for name in CRM_COUNTERS),
            F.count("tracking_code").alias("codes"),
            F.sum("visits").alias("visits"),
            F.sum("unsubscribe").alias("unsubscribe"),
        )
    )


def upload_history(uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each send, with the validity period and counter deltas of every version."""
    counters = ("delivered", "unique_click")
    versions = uploads.groupBy(*SEND_KEY, "uploaded_at").agg(
        F.count("*").alias("row_count"),
        *(
            decimal_sum_or_zero(read_number(F.col(name))).alias(name)
            for name in counters
        ),
    )
    return partitioned_prefix_scan(
        versions, SEND_KEY, ["uploaded_at"], neighbours=["uploaded_at", *counters]
    ).select(
        *SEND_KEY,
        F.col("position").cast("int").alias("version"),
        F.col("uploaded_at").alias("valid_from"),
        F.col("next_uploaded_at").alias("valid_to"),
        F.col("next_uploaded_at").isNull().alias("is_current"),
        "row_count",
        *counters,
        *(
            minus(F.col(name), coalesce_zero(f"previous_{name}")).alias(
                f"{name}_change"
            )
            for name in counters
        ),
    )


def _parse_label_and_counters(uploads: DataFrame) -> DataFrame:
    return clean_delivery_labels(uploads).withColumns(
        {name: read_number(F.col(name)) for name in CRM_COUNTERS}
    )
