"""Find malformed input values that the other operators would parse as null."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dates import read_dotted_day, read_iso_day, read_send_month
from sendledger.functions.numbers import read_integer, read_number, sum_or_zero
from sendledger.functions.tracking import code_from_url
from sendledger.operators.joins import union_by_name
from sendledger.sources.schemas import CRM_COUNTERS, LEGACY_MEASURES

# The parser that the operators apply to each string column, by table.
COLUMN_PARSERS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "crm_uploads": {
        "send_date": read_send_month,
        "url": code_from_url,
        **dict.fromkeys(CRM_COUNTERS, read_number),
    },
    "invoice_lines": {
        "org": read_integer,
        "sale_date": read_dotted_day,
        "net": read_number,
        "quantity": read_number,
    },
    "legacy_invoice_lines": {
        "sale_date": read_iso_day,
        "net": read_number,
        "quantity": read_number,
    },
    "legacy_campaigns": dict.fromkeys(LEGACY_MEASURES, read_number),
    "fx_yearly": {"rate_year": read_integer, "rate": read_number},
    "org_countries": {"org": read_integer},
}


def find_rejects(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per unparseable value, with its table, its column, the ``value`` and the full ``row`` as JSON."""
    return union_by_name(
        *(
            _find_table_rejects(inputs[table_name], table_name)
            for table_name in COLUMN_PARSERS
        )
    )


def summarize_rejects(inputs: Mapping[str, DataFrame], rejects: DataFrame) -> DataFrame:
    """Count total, null and unparseable rows for each validated column, without parsing the inputs again."""
    counts = union_by_name(
        *(
            _null_counts(inputs[table_name], table_name)
            for table_name in COLUMN_PARSERS
        ),
        rejects.withColumn("unreadable", F.lit(1)),
    )
    return counts.groupBy("table_name", "column_name").agg(
        sum_or_zero("total_rows").alias("total_rows"),
        sum_or_zero("null_rows").alias("null_rows"),
        F.count("unreadable").alias("unreadable_rows"),
    )


def _find_table_rejects(df: DataFrame, table_name: str) -> DataFrame:
    error_flags = {
        f"{column}_unreadable": F.col(column).isNotNull()
        & parser(F.col(column)).isNull()
        for column, parser in COLUMN_PARSERS[table_name].items()
    }
    parse_errors = [
        F.when(
            F.col(flag),
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")),
        )
        for flag, column in zip(error_flags, COLUMN_PARSERS[table_name])
    ]
    return (
        df.withColumns(error_flags)
        .withColumn("fault", F.explode(F.array(*parse_errors)))
        .filter(F.col("fault").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            "fault.*",
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
    )


def _null_counts(df: DataFrame, table_name: str) -> DataFrame:
    columns = list(COLUMN_PARSERS[table_name])
    return (
        df.agg(
            F.count("*").alias("total_rows"),
            *(F.count_if(F.isnull(column)).alias(column) for column in columns),
        )
        .unpivot("total_rows", columns, "column_name", "null_rows")
        .withColumn("table_name", F.lit(table_name))
    )
