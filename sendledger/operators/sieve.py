"""A Bloom filter for pre-filtering a large table by key without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.sources.scratch import materialize

# Maximum number of 64-bit slots in a filter, which caps its broadcast at 32 MB of rows.
MAX_SLOTS = 1 << 21

_KEYS_PER_SLOT = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """A bounded-size Bloom filter built on one column of a materialized table and applied while scanning another.

    Use it to skip irrelevant rows before a join or an expensive expression. Null is treated as a regular key.
    Beyond tens of millions of keys the false positive rate keeps rising, which affects only performance.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._wanted, self._key = keys_df.select(key), key
        self._slots = min(keys_df.count() // _KEYS_PER_SLOT + 1, MAX_SLOTS)
        slot, bitmask = self._address(F.col(key))
        slots = self._wanted.groupBy(slot.alias("slot")).agg(
            F.bit_or(bitmask).alias("bits")
        )
        self._filter = materialize(slots.coalesce(1))

    def hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives (the same keys in every table)."""
        return self._probe(df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``hits`` excludes."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        slot, bitmask = self._address(df[self._key])
        might_contain = (slot == self._filter["slot"]) & (
            self._filter["bits"].bitwiseAND(bitmask) == bitmask
        )
        return df.join(F.broadcast(self._filter), might_contain, how)

    def _address(self, key: Column) -> tuple[Column, Column]:
        key = key.cast(self._wanted.schema[0].dataType)
        one = F.lit(1).cast("bigint")
        bitmask = F.lit(0)
        for seed in range(_BITS_PER_KEY):
            bitmask = bitmask.bitwiseOR(
                F.call_function(
                    "shiftleft", one, F.pmod(F.hash(key, F.lit(seed)), F.lit(64))
                )
            )
        return F.pmod(F.xxhash64(key), F.lit(self._slots)), bitmask
