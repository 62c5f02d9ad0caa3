"""Tests that every query expressible in SQL returns the same rows as its reference statement in DuckDB."""

import inspect
import re

import pytest

from sendledger.plans.catalog import QUERIES
from tests import messy_data
from tests.support import assert_same_rows, get_physical_plan, run_sql, write_inputs

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Together these queries cover every stage, so they also run against the sample data and empty tables.
END_TO_END_QUERIES = [
    "campaign_report",
    "single_count_report",
    "sales_monthly_by_type",
    "validate_inputs",
]

# Physical operators that compare all pairs of rows or run Python code outside the JVM.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def assert_matches_sql(spark, input_dir, query_name):
    columns, expected = run_sql(input_dir, SQL_STATEMENTS[query_name])
    result = QUERIES[query_name](spark, input_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result))
    return expected


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_messy_data(spark, messy_tables, written_plans, name):
    assert assert_matches_sql(
        spark, messy_tables, name
    ), "the data gives this query nothing to do"
    assert not any(map(UNSCALABLE_OPERATORS.search, written_plans))


@pytest.mark.parametrize("name", ["campaign_report", "report_invoice_lineage"])
def test_matches_sql_with_null_labels_and_campaigns(spark, tmp_path, name):
    assert assert_matches_sql(
        spark, write_inputs(tmp_path, messy_data.generate_inputs(seed=4)), name
    )


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_sample_data(spark, medium_tables, name):
    assert assert_matches_sql(spark, medium_tables, name)


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(spark, empty_tables, name)


@pytest.mark.parametrize("name", ["campaign_report", "single_count_report"])
def test_results_do_not_depend_on_session_settings(
    spark, configure, messy_tables, name
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        }
    )
    assert_matches_sql(spark, messy_tables, name)
