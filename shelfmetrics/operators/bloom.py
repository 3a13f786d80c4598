"""Bloom filters that are built and applied in a single query plan to prefilter a table during its scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmetrics.operators import joins

_BITS_PER_KEY = 4


def _hash(key: tuple[str, ...]) -> str:
    return f"xxhash64({', '.join([f'bigint({key[0]})', *key[1:]])})"


def _word_and_mask_sql(key: tuple[str, ...], num_words: int) -> tuple[str, str]:
    """Return SQL for a key's word index and bitmask, derived from the high and low bits of a single hash."""
    hash_sql = _hash(key)
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return (
        f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {num_words}",
        f"({' | '.join(bits)})",
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of ``size`` 64-bit words, stored in ``words`` as one row per non-zero word.

    The row count stays within the broadcast limit regardless of the number of keys. Unlike broadcasting
    the keys themselves, this needs no upfront count, and filters can be chained without materialization.
    The false positive rate is about 1% at ten million keys, and over 50% at a hundred million.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, *key: str) -> "KeyFilter":
        """Build a filter from the keys in ``df``. ``key`` is SQL for an ID, followed by any string qualifiers."""
        num_words = max(joins.BROADCAST_ROWS, 1)
        word_index, mask = _word_and_mask_sql(key, num_words)
        words = df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        return cls(joins.broadcast_if_small(words, num_words), num_words)

    def sift(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key is in the filter, plus any false positives, without shuffling ``df``."""
        word_index, mask = _word_and_mask_sql(key, self.size)
        return df.join(
            self.words, expr(f"_word = {word_index} AND {mask} & ~_bits = 0"), "semi"
        )


@dataclass(frozen=True)
class KeyHashFilter:
    """A filter of the full 64-bit ``hashes`` of a key set known to be small. Building it needs no shuffle."""

    hashes: DataFrame

    def sift(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key is in the filter, plus rare hash collisions, without shuffling ``df``."""
        return df.join(self.hashes, expr(f"_hash = {_hash(key)}"), "semi")


def build_key_filter(
    checkpoint: joins.Checkpoint, *key: str
) -> KeyFilter | KeyHashFilter:
    """Build the cheapest broadcastable filter of a checkpoint's keys, based on its row count."""
    if checkpoint.small:
        return KeyHashFilter(
            checkpoint.hinted(checkpoint.frame.selectExpr(f"{_hash(key)} AS _hash"))
        )
    return KeyFilter.of(checkpoint.frame, *key)
