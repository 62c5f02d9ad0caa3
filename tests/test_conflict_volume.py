"""Tests that conflict resolution does not shuffle non-conflicting or preferred-source facts."""

from datetime import date

from sendledger.operators import conflicts
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    measure_shuffle_writes,
)

JULY = date(2024, 7, 1)
FACT_DDL = "source string, date date, campaign string"


def test_non_conflicting_facts_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [("BQ", JULY, f"c{i}") for i in range(2000)]
    actual = []
    input_dfs = make_df(spark, FACT_DDL, rows), make_df(
        spark, "date date, campaign string", [(JULY, "c7")]
    )
    shuffle_records, _ = measure_shuffle_writes(
        spark,
        lambda: actual.extend(
            collect_rows(conflicts.filter_conflicting_facts(*input_dfs))
        ),
    )
    assert_same_rows(actual, [(*row, row[2] == "c7") for row in rows])
    assert shuffle_records < 100


def test_preferred_source_facts_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = [*[("OLD", JULY, None)] * 2000, ("BQ", JULY, "alone")]
    actual = []
    facts_df = make_df(
        spark, FACT_DDL, [*expected, ("BQ", JULY, None), (None, JULY, "alone")]
    )
    shuffle_records, _ = measure_shuffle_writes(
        spark,
        lambda: actual.extend(
            collect_rows(conflicts.filter_by_source_priority(facts_df))
        ),
    )
    assert_same_rows(actual, expected)
    assert shuffle_records < 100
