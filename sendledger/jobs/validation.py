"""Job that validates the raw inputs before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendledger.operators.validation import (
    COLUMN_PARSERS,
    find_rejects,
    summarize_rejects,
)
from sendledger.sources.inputs import InputError, Inputs


def validate_inputs(
    spark: SparkSession, input_location: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Write rows with unparseable values to ``<output_path>/rejects`` and return the counts per column.

    Raises ``InputError`` on a schema mismatch. With ``strict``, also raises it for any
    unparseable value, after writing the rejects for inspection.
    """
    inputs = Inputs(spark, input_location).require(COLUMN_PARSERS)
    rejects = find_rejects(inputs)
    rejects_path = f"{output_path}/rejects"
    rejects.write.mode("overwrite").parquet(rejects_path)
    summary = summarize_rejects(
        inputs, spark.read.schema(rejects.schema).parquet(rejects_path)
    )
    if strict:
        failures = sorted(summary.filter(F.col("unreadable_rows") > 0).collect())
        if failures:
            details = ", ".join(
                f"{row.table_name}.{row.column_name} ({row.unreadable_rows})"
                for row in failures
            )
            raise InputError(
                f"unreadable values in {details}; the rows are in {rejects_path}"
            )
    return summary
