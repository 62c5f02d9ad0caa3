"""Tests for decimal formatting in CSV exports."""

from decimal import Decimal

import pytest

from sendledger.sources.csv_files import read_csv, write_csv_folders
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_export_without_trailing_zeros_and_round_trip_exactly(
    spark, configure, tmp_path, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    plain_decimals = ["100", "-10.05", "12345678901234567890123456789.123456789"]
    rows = [
        ("a", None),
        *(("a", Decimal(text)) for text in (*plain_decimals, "0", "0.00000001")),
    ]
    df = make_df(spark, "store string, amount decimal(38,9)", rows)
    write_csv_folders(df, str(tmp_path / "csv"), by="store", folder_label="folder")
    lines = {
        line
        for file in tmp_path.glob("csv/*/*.csv")
        for line in file.read_text().splitlines()
    }
    assert {f"a,{text}" for text in plain_decimals} <= lines
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), rows)
