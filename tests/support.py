"""Test helpers for building small inputs and comparing results."""

import math
from decimal import Context, Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendledger.config import DEFAULT_CONFIG
from sendledger.sources.schemas import INPUT_SCHEMAS
from sendledger.stages import Stages


def make_link(campaign, source="crm", medium="email"):
    return f"https://shop.example/?utm_source={source}&utm_medium={medium}&utm_campaign={campaign}"


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(
            struct, [dict(zip(struct.names, row, strict=True)) for row in rows]
        ),
        struct,
    )


def table(spark, name, rows):
    """Create a DataFrame for the named input table from dictionaries. Missing columns default to null."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_SCHEMAS[name], rows), INPUT_SCHEMAS[name]
    )


def make_stages(spark, config=DEFAULT_CONFIG, **tables):
    """Build the pipeline stages from the given rows. Omitted tables default to empty."""
    return Stages(
        {name: table(spark, name, tables.get(name, [])) for name in INPUT_SCHEMAS},
        config,
    )


def write_file(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[name], rows), path)


def write_inputs(directory, tables):
    """Write all input tables to a directory as Parquet and return its path. Omitted tables default to empty."""
    for name in INPUT_SCHEMAS:
        write_file(Path(directory) / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def run_sql(input_dir, statement):
    """Run a DuckDB statement against the input tables in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def get_physical_plan(df):
    """Return the physical plan as a string. Once the DataFrame has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_writes(spark, action):
    """Run an action and return the number of shuffle records and bytes it writes."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    attempts = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(attempt.shuffleWriteRecords() for attempt in attempts), sum(
        attempt.shuffleWriteBytes() for attempt in attempts
    )


def get_parquet_codecs(df):
    """Return the compression codecs of the Parquet files that a DataFrame reads."""
    footers = (pq.read_metadata(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Only doubles use a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_arrow_table(schema, rows):
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    def to_canonical_string(value):
        is_number = isinstance(value, int | Decimal)
        return repr(Decimal(value).normalize(Context(prec=50)) if is_number else value)

    exact_values = [
        "" if isinstance(value, float) else to_canonical_string(value) for value in row
    ]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
