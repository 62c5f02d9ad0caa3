"""Tests for input loading, scratch directories, catalog tables and CSV I/O."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sendledger.operators.sales import current_lines
from sendledger.sources.csv_files import read_csv, write_csv_folders
from sendledger.sources.inputs import InputError, Inputs, conform_to_schema
from sendledger.sources.schemas import INPUT_SCHEMAS
from sendledger.sources.scratch import (
    materialize,
    materialize_all,
    scratch_path,
    scratch_scope,
)
from tests.support import assert_same_rows, make_df, collect_rows, table

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
COUNTS_SCHEMA = "month date, count bigint"


def test_conform_to_schema_reorders_and_casts_columns(spark):
    schema = "extra int, visits int, unsubscribe int, order_id string, tracking_code string, visit_date date"
    conformed_df = conform_to_schema(
        make_df(spark, schema, [(0, 1, 2, "O1", "a", MAY)]), "web_traffic"
    )
    assert conformed_df.schema == INPUT_SCHEMAS["web_traffic"]
    assert collect_rows(conformed_df) == [(MAY, "a", "O1", 1, 2)]


def test_accepts_numeric_and_timestamp_input_types(spark):
    schema = "org int, sale_date timestamp_ntz, net double, quantity decimal(38,9)"
    typed_df = make_df(
        spark, schema, [(100, datetime(2024, 6, 1, 10), 12_345_678.5, Decimal("1e-9"))]
    )
    id_columns = dict.fromkeys(
        ("purchase_order", "reference", "invoice", "segment_id"), F.lit(10**18 + 1)
    )
    lines_df = current_lines(
        conform_to_schema(typed_df.withColumns(id_columns), "invoice_lines"), since=MAY
    )
    expected = (
        "100",
        "1000000000000000001",
        JUNE,
        Decimal("12345678.5"),
        Decimal("1e-9"),
    )
    assert collect_rows(lines_df, "org", "invoice", "sale_date", "net", "quantity") == [
        expected
    ]


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        InputError,
        match="column rate_month is string, not date; column rate is missing",
    ):
        conform_to_schema(
            make_df(spark, "org string, rate_month string", []), "fx_monthly"
        )


def test_reads_inputs_from_catalog(spark):
    table(
        spark, "org_countries", [{"org": "100", "country_code": "IT"}]
    ).write.saveAsTable("default.org_countries")
    assert collect_rows(Inputs(spark, "catalog:default")["org_countries"]) == [
        ("100", "IT")
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_files = [
            get_first_input_file(df)
            for df in materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.is_relative_to(checkpoint_dir.removeprefix("file:"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(stub_spark, "step")


def add(existing_df, changes_df):
    return (
        existing_df.unionByName(changes_df)
        .groupBy("month")
        .agg(F.sum("count").alias("count"))
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge-case strings that CSV readers and file systems tend to corrupt.
    texts = [
        None,
        "",
        " ",
        " a\t",
        '"',
        '""',
        'a,"b"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "null",
        "\\N",
    ]
    texts += ["\0a", "\N{BYTE ORDER MARK}a", "é😀", "x" * 100_000]
    stores = [
        None,
        "A-B",
        "A/B=C%-D",
        "É😀-IT",
        "#-",
        "A B-C",
        "A+B-C",
        "L" * 300 + "-1",
        "L" * 300 + "-2",
    ]
    typed_values = [
        (Decimal(0), 1e-300, date.min),
        (Decimal("-1e-9"), 0.1 + 0.2, date.max),
        (None, None, None),
    ]
    rows = [
        (store, text, *typed_values[index % 3])
        for store in stores
        for index, text in enumerate(texts)
    ] * 2
    source_df = make_df(
        spark,
        "store string, text string, amount decimal(38,9), revenue double, day date",
        rows,
    )
    write_csv_folders(
        source_df, str(tmp_path / "csv"), by="store", folder_label="folder"
    )
    assert len(list(tmp_path.glob("csv/folder=*"))) == len(stores)
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), source_df.schema), rows)
