"""Job that publishes a campaign table whose revenue reconciles with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.functions.numbers import sum_or_zero
from sendledger.operators.attribution import single_count_report
from sendledger.operators.crm import build_engagement_report
from sendledger.sources.scratch import materialize, run_concurrently
from sendledger.sources.tables import PartitionedTable
from sendledger.stages import Stages

# Floating-point sums are order-dependent. This tolerance, relative to the sum of absolute revenue, is well above that error.
_TOLERANCE = 1e-9


class ReconciliationError(RuntimeError):
    """Raised when reported revenue does not match currency-converted sales."""


def publish_single_count_report(
    spark: SparkSession,
    input_location: str,
    output_path: str,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Attribute each sale to one campaign, reconcile revenue, then overwrite and return the table at ``output_path``."""
    stages = Stages.read(spark, input_location, config)
    last_sends, engagement = run_concurrently(
        spark,
        lambda: stages.last_sends,
        lambda: materialize(
            build_engagement_report(stages.crm_monthly, stages.web_monthly)
        ),
    )
    report = materialize(single_count_report(last_sends, engagement))
    sales, _, _ = stages.attribution_inputs
    reconcile_revenue(report, sales)
    table = PartitionedTable(spark, output_path, report.schema, "month")
    table.replace(report)
    return table.read()


def reconcile_revenue(report: DataFrame, sales: DataFrame) -> None:
    """Raise ``ReconciliationError`` if the two ``revenue`` totals differ by more than the tolerance."""
    report_total = report.agg(sum_or_zero("revenue")).first()[0]
    sales_total, abs_sales_total = sales.agg(
        sum_or_zero("revenue"), sum_or_zero(F.abs("revenue"))
    ).first()
    if abs(report_total - sales_total) > _TOLERANCE * max(abs_sales_total, 1.0):
        raise ReconciliationError(
            f"the report holds revenue of {report_total:.2f}, but sales come to {sales_total:.2f}"
        )
