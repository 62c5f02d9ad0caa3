"""CSV exports for BI tools that round-trip without data loss."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

# Standard CSV: quotes are escaped by doubling, null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so keep the files small.
_ROWS_PER_FILE = 1_000_000
_MAX_FOLDER_NAME_LENGTH = 64
_NULL_FOLDER = "unassigned"


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame as CSV, overwriting any files at the path."""
    _csv_writer(df).csv(path)


def write_csv_folders(df: DataFrame, path: str, by: str, folder_label: str) -> None:
    """Overwrite the path with CSV files, one ``<folder_label>=<value>`` partition per value of column ``by``.

    The files keep every column, so each partition is self-contained. Trailing zeros are stripped from decimals.
    """
    partitioned_df = df.withColumn(folder_label, _folder_name(F.col(by))).hint(
        "rebalance", folder_label
    )
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    formatted_df = partitioned_df.withColumns(
        {name: _strip_trailing_zeros(F.col(name)) for name in decimal_columns}
    )
    _csv_writer(formatted_df).partitionBy(folder_label).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on a header mismatch or a malformed row."""
    # Spark reads any string equal to ``nullValue`` as null, so use a sentinel that cannot occur in the data.
    options = {
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(path)
        .select(*schema.names)
    )


def _csv_writer(df: DataFrame):
    options = {"maxRecordsPerFile": _ROWS_PER_FILE, "partitionOverwriteMode": "static"}
    return df.write.mode("overwrite").options(**_CSV_OPTIONS, **options)


def _strip_trailing_zeros(number: Column) -> Column:
    return F.regexp_replace(number.cast("string"), r"\.0+\z|(\.[0-9]*[1-9])0+\z", "$1")


def _folder_name(value: Column) -> Column:
    """Return a filesystem-safe name: the URL-encoded value, or its SHA-256 hash if the encoding is too long."""
    encoded = F.url_encode(value)
    name = F.when(F.length(encoded) <= _MAX_FOLDER_NAME_LENGTH, encoded).otherwise(
        F.sha2(value, 256)
    )
    return F.coalesce(name, F.lit(_NULL_FOLDER))
