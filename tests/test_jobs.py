"""End-to-end tests for the batch jobs, from CLI invocation to output files."""

import csv
import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from sendledger.cli import main
from sendledger.jobs import single_count, uploads
from sendledger.operators.crm import add_upload_tracking_codes, keep_latest_upload
from sendledger.plans.catalog import QUERIES
from sendledger.sources.inputs import Inputs
from sendledger.sources.schemas import REPORT_SCHEMA
from tests import messy_data
from tests.support import assert_same_rows, make_df, collect_rows, table, write_inputs
from tests.worked_example import INPUTS, EXPECTED_REPORT


def run(command, input_path, output_path, *options):
    return main(
        [
            *command.split(),
            "--input",
            str(input_path),
            "--output",
            str(output_path),
            *options,
        ]
    )


def report_rows(spark, rows):
    return make_df(spark, REPORT_SCHEMA.simpleString(), rows)


def test_export_writes_plain_csv_and_overwrites_previous_output(
    spark, example_tables, tmp_path
):
    def read_csv_rows(folder):
        return [
            row
            for file in folder.glob("*.csv")
            for row in csv.DictReader(file.read_text("utf-8").splitlines())
        ]

    (tmp_path / "storefronts/storefront=GONE-IT").mkdir(parents=True)
    assert run("export", example_tables, tmp_path) == 0
    partitions = {
        folder.name: read_csv_rows(folder)
        for folder in tmp_path.glob("storefronts/storefront=*")
    }
    assert partitions.keys() == {
        "storefront=ACME-UK",
        "storefront=ACME-IT",
        "storefront=ACME-NOT+SET",
    }
    assert [list(row) for row in partitions["storefront=ACME-IT"]] == [
        REPORT_SCHEMA.names
    ] * 3
    row_counts = {
        row["ecommerce"]: row["row_count"]
        for row in read_csv_rows(tmp_path / "control_totals")
    }
    assert row_counts == {"ACME-UK": "4", "ACME-IT": "3", "ACME-NOT SET": "2"}


def test_lineage_reconciles_with_report_excluding_legacy_and_cookieless_revenue(
    spark, tmp_path
):
    tables = messy_data.generate_inputs(seed=7)
    legacy_rows = [{**row, "revenue": None} for row in tables["legacy_campaigns"]]
    input_path = write_inputs(
        tmp_path / "inputs",
        {**tables, "legacy_campaigns": legacy_rows, "cookieless_revenue": []},
    )
    totals = []
    for command in ("publish", "lineage"):
        assert run(command, input_path, tmp_path / command) == 0
        revenue_df = (
            spark.read.parquet(str(tmp_path / command))
            .groupBy("date", "campaign")
            .sum("revenue_local", "revenue")
        )
        totals.append([row for row in collect_rows(revenue_df) if row[2]])
    assert totals[0]
    assert_same_rows(*totals)


def test_single_count_report_counts_each_sale_once(spark, example_tables, tmp_path):
    assert run("single-count", example_tables, tmp_path / "table") == 0
    campaign_revenue_df = (
        spark.read.parquet(str(tmp_path / "table")).groupBy("campaign").sum("revenue")
    )
    assert_same_rows(
        campaign_revenue_df, [("GB_SUMMER", 136.0), ("IT_PROMO", 30.0), (None, 145.0)]
    )


def test_revenue_mismatch_raises_reconciliation_error(spark):
    sales_df = make_df(spark, "revenue double", [(100.0,), (-0.5,), (None,)])
    single_count.reconcile_revenue(
        make_df(spark, "revenue double", [(99.5,)]), sales_df
    )
    with pytest.raises(single_count.ReconciliationError):
        single_count.reconcile_revenue(
            make_df(spark, "revenue double", [(99.51,)]), sales_df
        )


def test_validation_quarantines_rejected_records(
    spark, example_tables, tmp_path, capsys
):
    assert run("validate", example_tables, tmp_path, "--strict") == 0
    # Synthetic invoice line with two unparseable values.
    line = {"org": "HQ", "invoice": "I1", "net": "12,50", "quantity": "1"}
    input_path = write_inputs(tmp_path / "inputs", {"invoice_lines": [line]})
    assert run("validate", input_path, tmp_path, "--strict") == 1
    assert "invoice_lines.net (1), invoice_lines.org (1)" in capsys.readouterr().err
    rejects = sorted(collect_rows(spark.read.parquet(str(tmp_path / "rejects"))))
    assert [(*reject[:3], json.loads(reject[3])) for reject in rejects] == [
        ("invoice_lines", "net", "12,50", line),
        ("invoice_lines", "org", "HQ", line),
    ]


def test_upload_merge_is_order_independent_and_idempotent(
    spark, small_tables, tmp_path
):
    uploads_df = Inputs(spark, small_tables)["crm_uploads"]
    path = str(tmp_path / "uploads")
    first, second, third = uploads.split_into_batches(uploads_df, 3)
    assert (
        min(batch.count() for batch in (first, second, third)) > uploads_df.count() / 4
    )
    for batch in (third, first, third, second):
        uploads.merge_uploads(batch, path)
    assert_same_rows(
        uploads.read_stored_uploads(spark, path),
        keep_latest_upload(add_upload_tracking_codes(uploads_df)),
    )


def test_newer_upload_replaces_all_rows_for_same_send(spark, tmp_path):
    path = str(tmp_path / "uploads")
    null_timestamp_input = write_inputs(
        tmp_path / "batch", {"crm_uploads": [{"delivered": "1"}] * 3}
    )
    for _ in range(2):
        assert run("merge-uploads", null_timestamp_input, path) == 0
    assert (
        collect_rows(uploads.read_stored_uploads(spark, path), "delivered")
        == [("1",)] * 3
    )
    uploads.merge_uploads(
        table(
            spark,
            "crm_uploads",
            [{"delivered": "2", "uploaded_at": datetime(2024, 7, 1)}],
        ),
        path,
    )
    assert collect_rows(uploads.read_stored_uploads(spark, path), "delivered") == [
        ("2",)
    ]


def test_queries_can_be_listed_and_run_by_name(spark, example_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        run("query fx_rates", example_tables, tmp_path / "rates", "--rate-year", "2024")
        == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "rates"))) == [
        ("200", "UK", 0.5, 2024)
    ]
