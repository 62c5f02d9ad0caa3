"""Intermediate pipeline stages between the raw inputs and the report, each built on first access."""

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.operators import (
    attribution,
    crm,
    currency,
    facts,
    lineage,
    order_matching,
    report,
    revenue,
    sales,
    web,
)
from sendledger.operators.wide_orders import SplitOrderMap, split_wide_orders
from sendledger.sources.inputs import Inputs
from sendledger.sources.schemas import CRM_COUNTERS, MEASURES
from sendledger.sources.scratch import (
    COMPRESSION,
    materialize,
    materialize_all,
    run_concurrently,
)


class Stages:
    """Pipeline stages for one set of inputs. Stages are lazy, except where they materialize reused results."""

    def __init__(
        self, inputs: Mapping[str, DataFrame], config: ReportConfig = DEFAULT_CONFIG
    ):
        self.inputs = inputs
        self.config = config

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
    ) -> "Stages":
        """Create the stages from the input tables at ``location``."""
        return cls(Inputs(spark, location), config)

    @cached_property
    def uploads(self) -> DataFrame:
        """All CRM uploads with their tracking codes."""
        return crm.add_upload_tracking_codes(self.inputs["crm_uploads"])

    @cached_property
    def crm_monthly(self) -> DataFrame:
        """Monthly counters of the newest uploads."""
        return crm.crm_monthly(self.uploads)

    @cached_property
    def crm_labels(self) -> DataFrame:
        """The distinct labels of the newest uploads, stored."""
        return materialize(self.crm_monthly.select("delivery_label").distinct())

    @cached_property
    def web_monthly(self) -> DataFrame:
        """Web traffic aggregated by tracking code and month."""
        return web.web_monthly(self.inputs["web_traffic"])

    @cached_property
    def order_map(self) -> DataFrame:
        """All (order ID, tracking code) pairs."""
        return web.order_tracking_map(self.inputs["web_traffic"])

    @cached_property
    def tracked_orders(self) -> DataFrame:
        """Order map rows that have a valid order ID and a tracking code."""
        return web.tracked_orders(self.order_map)

    @cached_property
    def yearly_rates(self) -> DataFrame:
        """FX rates for the rate year, materialized so Spark knows their size before planning a shuffle of sales."""
        tables = (
            self.inputs[name]
            for name in ("invoice_lines", "fx_yearly", "org_countries")
        )
        return materialize(currency.get_yearly_fx_rates(*tables, self.config.rate_year))

    @cached_property
    def monthly_rates(self) -> DataFrame:
        """One FX rate per organization and month."""
        return currency.monthly_rates(self.inputs["fx_monthly"])

    @cached_property
    def current_lines(self) -> DataFrame:
        """Invoice lines from the current sales system, on or after the cutover."""
        return sales.current_lines(self.inputs["invoice_lines"], self.config.cutover)

    @cached_property
    def lines(self) -> DataFrame:
        """Union of legacy invoice lines before the cutover and current lines on or after it."""
        tables = (
            self.inputs[name] for name in ("invoice_lines", "legacy_invoice_lines")
        )
        return sales.union_lines_at_cutover(*tables, self.config.cutover)

    @cached_property
    def current_sales(self) -> DataFrame:
        """Sales on or after the cutover, computed without reading the legacy invoice lines."""
        return sales.sum_sales(self.current_lines, self.inputs["customer_segments"])

    @cached_property
    def sales(self) -> DataFrame:
        """Sales from both the legacy and current systems."""
        tables = (
            self.inputs[name]
            for name in ("invoice_lines", "legacy_invoice_lines", "customer_segments")
        )
        return sales.unify_sales(*tables, self.config.cutover)

    @cached_property
    def valued_sales(self) -> DataFrame:
        """Sales with their month and revenue converted at that month's FX rate."""
        return currency.add_revenue_at_monthly_rate(
            self.sales, self.monthly_rates
        ).drop("net")

    @cached_property
    def attributed_sales(self) -> DataFrame:
        """Sales joined to every tracking code of their web orders."""
        return order_matching.attribute_sales(self.sales, self.citable_orders)

    @cached_property
    def citable_orders(self) -> DataFrame:
        """Order map rows that can match a sale (non-null order ID), materialized."""
        return materialize(self.order_map.filter(F.col("order_id").isNotNull()))

    @cached_property
    def split_order_map(self) -> SplitOrderMap:
        """``citable_orders`` split to isolate wide orders, which have very many tracking codes."""
        return split_wide_orders(self.citable_orders)

    @cached_property
    def attribution_inputs(self) -> list[DataFrame]:
        """``valued_sales``, ``tracked_orders`` and distinct send days, materialized concurrently."""
        return materialize_all(
            self.valued_sales,
            self.tracked_orders,
            crm.get_distinct_send_days(self.uploads),
        )

    @cached_property
    def last_sends(self) -> DataFrame:
        """Each sale attributed to the latest send among its tracking codes."""
        return attribution.attribute_last_send(*self.attribution_inputs)

    def sales_monthly(
        self, by_type: bool = False, since_cutover: bool = False
    ) -> DataFrame:
        """Aggregate revenue and orders by month and tracking code, and optionally by transaction type."""
        orders, rates = self._orders_and_rates
        attributed = order_matching.attribute_sales(
            self.current_sales if since_cutover else self.sales, orders.narrow
        )
        return revenue.sales_monthly(attributed, rates, by_type, orders.wide)

    def coded_sales_monthly(
        self, by_type: bool = False, since_cutover: bool = False
    ) -> DataFrame:
        """Return the ``sales_monthly`` rows that have a tracking code, using one fewer join."""
        orders, rates = self._orders_and_rates
        matches = order_matching.match_sales(
            self.current_sales if since_cutover else self.sales, orders.narrow
        )
        return revenue.sales_monthly(matches, rates, by_type, orders.wide).filter(
            F.col("tracking_code").isNotNull()
        )

    def sales_rollups(self) -> DataFrame:
        """Aggregate post-cutover sales with a tracking code at both grains. No other sales contribute to facts."""
        orders, rates = self._orders_and_rates
        matches = order_matching.match_sales(
            revenue.with_month_and_transaction_type(self.current_sales), orders.narrow
        )
        return revenue.sales_rollups(matches, rates, orders.wide)

    def facts(
        self, measures: Collection[str] = MEASURES, traced: bool = False
    ) -> DataFrame:
        """Build facts from all four sources with the given measures, adding the sales group key if ``traced``.

        Spark cannot prune columns across a materialized table, so unused measures are set to null
        before the monthly tables are written. This avoids parsing or aggregating them.
        """
        unused = {*CRM_COUNTERS, *MEASURES} - set(measures)
        legacy = self.inputs["legacy_campaigns"]

        def nullify_unused(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in df.dtypes
                    if name in unused
                }
            )

        sends, rollups = run_concurrently(
            legacy.sparkSession,
            lambda: materialize(nullify_unused(self.crm_monthly)),
            lambda: materialize(nullify_unused(self.sales_rollups())),
        )
        rollups = lineage.with_sales_group_key(rollups) if traced else rollups
        traffic = nullify_unused(self.web_monthly)
        return facts.campaign_facts(
            sends, rollups, traffic, legacy, self.yearly_rates, self.config
        ).drop(*unused)

    def stored_facts(
        self, measures: Collection[str] = MEASURES, traced: bool = False
    ) -> DataFrame:
        """Materialize ``facts`` for steps that read them more than once."""
        return materialize(self.facts(measures, traced), compression=COMPRESSION)

    def report(self, measures: Collection[str] = MEASURES) -> DataFrame:
        """Build the monthly campaign report with the given measures plus ``delivered``, which resolves conflicts."""
        return report.campaign_report(
            self.stored_facts({*measures, "delivered"}),
            self.inputs["cookieless_revenue"],
        )

    def invoice_lineage(self) -> DataFrame:
        """Return the invoices that contribute to the report's revenue for each date and campaign."""
        traced_facts = self.stored_facts(["delivered"], traced=True)
        return lineage.invoice_lineage(
            traced_facts, self.current_sales, self.citable_orders, self.yearly_rates
        )

    @cached_property
    def _orders_and_rates(self) -> list:
        spark = self.inputs["web_traffic"].sparkSession
        return run_concurrently(
            spark, lambda: self.split_order_map, lambda: self.yearly_rates
        )
