"""Tests for Arrow batch size configuration."""

import pyarrow as pa
from pyspark.sql import functions as F

from sendledger.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    configure_arrow_batch_size,
)


def test_batch_size_is_bounded_without_truncating_long_texts(spark):
    session = spark.newSession()
    num_texts = 200
    text_bytes = 100_000
    configure_arrow_batch_size(session)

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    docs = session.range(num_texts, numPartitions=1).select(
        F.repeat(F.lit("a"), text_bytes).alias("text")
    )
    sizes = [
        row.size
        for row in docs.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) == num_texts * text_bytes
    assert max(sizes) <= BATCH_BYTES + text_bytes


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
