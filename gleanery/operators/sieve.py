"""A bounded-size Bloom filter for pre-filtering fact rows before a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators import balance

# A table larger than this multiple of the broadcast limit would saturate the filter.
CAPACITY = 16

# The filter is a table of indexed 64-bit words. Each key sets three bits in one word.
_WORD_BYTES = 16
# Types for which equal values are guaranteed to have equal hashes.
_PLAIN_TYPES = {"int", "bigint", "string"}


def can_use_bloom_filter(lookup_table: DataFrame) -> bool:
    """Check that broadcasts are enabled and a materialized table's filter would be selective."""
    return balance.fits_broadcast(lookup_table, shrunk_by=CAPACITY)


def apply_bloom_filter(
    facts: DataFrame, lookup_table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Pre-filter fact rows by the join keys of a materialized lookup table.

    Keeps all matching rows and possibly some false positives. Returns ``facts`` unchanged if a
    Bloom filter cannot help.
    """
    fact_types = dict(facts.dtypes)
    is_hash_compatible = all(
        fact_types[key] == dtype in _PLAIN_TYPES
        for key, dtype in lookup_table.select(*join_keys).dtypes
    )
    if (
        not is_hash_compatible
        or balance.fits_broadcast(lookup_table)
        or not can_use_bloom_filter(lookup_table)
    ):
        return facts

    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in join_keys)})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 18), {balance.BROADCAST_BYTES // _WORD_BYTES})"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_filter = lookup_table.groupBy(word_index.alias("_word")).agg(
        F.expr(f"~bit_or({bit_mask}) AS _unset")
    )
    might_contain = (word_index == F.col("_word")) & F.expr(
        f"(_unset & ({bit_mask})) = 0"
    )
    # Avoid an inner join: Spark would push a later semi join below it and shuffle all fact rows.
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")
