"""Read the raw input tables and conform them to their declared schemas."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from sendledger.sources.schemas import INPUT_SCHEMAS
from sendledger.sources.scratch import run_concurrently

CATALOG_PREFIX = "catalog:"

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


class InputError(ValueError):
    """Raised when an input table is missing, does not match its schema or fails a strict check."""


class Inputs(Mapping[str, DataFrame]):
    """Mapping of table name to input DataFrame. Each table is loaded and validated on first access.

    ``location`` is a directory containing ``<table>.parquet`` files or directories, or
    ``catalog:<database>`` for tables in the session's catalog.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open(name), name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)

    def require(self, names: Iterable[str]) -> "Inputs":
        """Load and validate the given tables eagerly, so a job fails before writing any output."""
        run_concurrently(
            self._spark, *(partial(self.__getitem__, name) for name in names)
        )
        return self

    def _open(self, name: str) -> DataFrame:
        try:
            if self._location.startswith(CATALOG_PREFIX):
                return self._spark.table(
                    f"{self._location.removeprefix(CATALOG_PREFIX)}.{name}"
                )
            return self._spark.read.parquet(f"{self._location}/{name}.parquet")
        except AnalysisException as error:
            raise InputError(
                f"table {name} cannot be read from {self._location}"
            ) from error


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select an input table's declared columns in schema order and cast them to their declared types.

    Just passing the schema to the Parquet reader would fill a missing column with nulls, which would
    look like a month with no activity in the report. Columns declared as strings may also arrive as
    numeric or date types.
    """
    expected_schema = INPUT_SCHEMAS[name]
    if df.schema == expected_schema:
        return df
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif (
            column := _prepare_for_cast(
                F.col(field.name), actual_types[field.name], field.dataType
            )
        ) is None:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
        else:
            columns.append(column.cast(field.dataType).alias(field.name))
    if errors:
        raise InputError(f"table {name}: {'; '.join(errors)}")
    return df.select(*columns)


def _prepare_for_cast(
    column: Column, source_type: DataType, target_type: DataType
) -> Column | None:
    """Prepare a column for casting to the target type, or return ``None`` if the types are incompatible."""
    is_string_target = isinstance(target_type, StringType)
    if is_string_target and isinstance(source_type, NumericType):
        # A plain cast can produce scientific notation, which the number parser rejects.
        return F.call_function("format_number", column, F.lit("0.#########"))
    if is_string_target and isinstance(source_type, _TIME_TYPES):
        return column.cast("date")
    type_groups = (StringType, BooleanType, NumericType, _TIME_TYPES)
    return (
        column
        if any(
            isinstance(source_type, t) and isinstance(target_type, t)
            for t in type_groups
        )
        else None
    )
