"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row identity document digest length prefix size count score kept rate copies lot seed group node path slot bits "
    "weight target ids start word failed_bits findings toxic _salt _other_source position"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(
    seed, num_words, syllables="ba de ki lo mu na pe ri so tu va xe".split()
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows covering nulls, empty, blank and very long texts, unusual whitespace, and duplicate rows and IDs."""
    duplicate_row = (8, random_prose("repeated", 40), "xx", "a")
    return [
        (1, None, None, None),
        (2, "", "xx", "a"),
        (3, " \t\n\x0b\x0c\r", "xx", "b"),
        (4, random_prose("long", 200_000), "xx", "a"),
        (5, "😀 É é\x1cx\x85y z \0", "yy", "é"),
        (6, "x" * 70_000, "yy", "b"),
        (-7, f" {random_prose('spaced', 30)}\r\n".replace(" ", " \x0b "), None, "b"),
        duplicate_row,
        duplicate_row,
        (8, random_prose("same id", 40), "xx", None),
        (None, random_prose("no id", 40), "xx", "a"),
        (None, None, None, None),
    ]


def make_documents(spark, rows):
    """Create a documents DataFrame from row tuples or plain texts, using each text's index as its ID."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "xx", "a")
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("clash") for name in [*CLASHING_COLUMNS, "a.b"]})


def write_documents(folder, rows):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, Path(folder) / "documents.parquet")
    return str(folder)


def read_rows(location, name="documents"):
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def run_sql(location, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{location}/documents.parquet'"
        )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()
