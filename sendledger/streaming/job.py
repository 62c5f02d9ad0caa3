"""Shared streaming utilities for running jobs and deduplicating keys across micro-batches."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sendledger.operators.sieve import BloomFilter
from sendledger.sources.scratch import materialize, scratch_scope
from sendledger.sources.tables import AppendTable

# State never expires, so default to on-disk RocksDB with changelog checkpointing. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 250_000
_MAX_PARTITIONS_PER_CORE = 8

# Each partition keeps its state stores open, so many partitions need small buffers. Row tracking adds a read per write.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "4",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch handler and a reader for its output table.

    ``folder`` holds both the checkpoint and the job's tables, which must be kept together. On restart
    Spark replays the last batch with the same batch ID, so ``store`` must be idempotent.
    ``settings`` override the session configuration for this query only.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    output_mode: str = "update"
    settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def start(self, interval: str) -> StreamingQuery:
        """Start the query in the background with the given trigger interval, for example ``"10 minutes"``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        # A query copies the session configuration on start, so the overrides can be reverted right afterwards.
        conf = self.stream.sparkSession.conf
        overrides = {
            **_filter_unset_settings(self.stream.sparkSession, STATE_SETTINGS),
            **self.settings,
        }
        original_values = {name: conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            conf.set(name, value)
        try:
            return (
                writer.outputMode(self.output_mode).foreachBatch(self._process).start()
            )
        finally:
            for name, value in original_values.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to avoid recomputing it on each use. Reading it back in the stream's own
        # session also allows adaptive query execution, which Spark disables for stateful micro-batches.
        with scratch_scope():
            self.store(materialize(batch_df, self.stream.sparkSession), batch_id)


def state_settings_for(spark: SparkSession, input_rows: int) -> dict[str, str]:
    """Return settings that size the state partitions for ``input_rows``, or ``{}`` if the session has enough.

    Adaptive query execution never splits state partitions, and a checkpoint keeps its initial partition count.
    """
    max_partitions = _MAX_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    num_partitions = min(math.ceil(input_rows / _ROWS_PER_PARTITION), max_partitions)
    if num_partitions <= int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)):
        return {}
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
        **_filter_unset_settings(spark, _LARGE_STATE_SETTINGS),
    }


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark logs and reuses when it replays the batch."""
    return stream.withColumn("batch_time", F.current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate over ``with_batch_time`` rows that is true only in the first batch containing the key.

    ``dropDuplicates`` would shuffle every row of a hot key to one task; partial aggregation combines them first.
    """
    return F.min("batch_time") == F.max("batch_time")


def append_new_rows(table: AppendTable, df: DataFrame, batch_id: int) -> DataFrame:
    """Append and return the rows not seen in any earlier batch. Input rows must be distinct and contain no nulls.

    A Bloom filter on the first column prefilters the existing rows, so only possible matches are shuffled.
    """
    candidates = materialize(df)
    possible_matches = BloomFilter(candidates, df.columns[0]).hits(
        table.read(before_batch=batch_id)
    )
    return table.append(
        candidates.join(possible_matches, df.columns, "left_anti"), batch_id
    )


def _filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
