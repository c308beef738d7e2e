"""Joins between a large, wide DataFrame and a lookup table that matches only some of its rows.

A small table is broadcast. For a larger table, only a Bloom filter of its keys is broadcast, so
most unmatched rows still avoid a shuffle. The table is read several times, so stage it first.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.keys import all_not_null, quote_identifier
from tracklake.operators.joins import lookup_join
from tracklake.scratch import is_small, staged

# Each key sets 4 bits in one 64-bit word. At 4 keys per word, the false positive rate is about 0.5%.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
# Caps the broadcast size. An overfilled filter has more false positives, but no false negatives.
MOST_WORDS = 1 << 22


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``table`` and definite non-matches.

    Does not shuffle ``rows``. Null is treated as a regular key value, and rows with the same key
    always end up in the same output.
    """
    return _split_by_condition(
        _probe_bloom_filter(rows, table, on, "_likely"), F.col("_likely"), "_likely"
    )


def bloom_left_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a left ``lookup_join``, shuffling at most the rows that pass the Bloom filter."""
    if is_small(table):
        return lookup_join(rows, F.broadcast(table), on, "left")
    candidates, non_candidates = split_by_bloom_filter(rows, table, on)
    return lookup_join(candidates, table, on, "left").unionByName(
        non_candidates, allowMissingColumns=True
    )


@contextmanager
def split_by_match(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the staged result of an inner ``lookup_join`` and the unmatched rows.

    Both DataFrames are valid only inside the ``with`` block.
    """
    if is_small(table):
        table = F.broadcast(table)
        with staged(lookup_join(rows, table, on)) as matches:
            yield matches, lookup_join(rows, table, on, "left_anti")
        return
    candidates, non_candidates = split_by_bloom_filter(rows, table, on)
    with staged(
        lookup_join(candidates, table.withColumn("_found", F.lit(True)), on, "left")
    ) as joined:
        false_positives = joined.filter("_found IS NULL").select(
            *map(quote_identifier, rows.columns)
        )
        yield joined.filter("_found").drop("_found"), non_candidates.union(
            false_positives
        )


@contextmanager
def split_by_key_presence(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield an exact split of ``rows`` into those whose join key exists in ``table`` and the rest.

    Even matched rows avoid a shuffle, because a join on just the key columns identifies the few
    Bloom filter false positives. Keys containing a null never match. Both DataFrames are valid
    only inside the ``with`` block.
    """
    if is_small(keys := table.select(*map(quote_identifier, on))):
        keys = F.broadcast(keys)
        yield lookup_join(rows, keys, on, "left_semi"), lookup_join(
            rows, keys, on, "left_anti"
        )
        return
    probed = _probe_bloom_filter(rows, keys, on, "_passed")
    is_candidate = F.col("_passed") & all_not_null(*on)
    false_positives = lookup_join(
        probed.filter(is_candidate).select(*map(quote_identifier, on)),
        keys,
        on,
        "left_anti",
    )
    with staged(
        false_positives.distinct().withColumn("_stray", F.lit(True))
    ) as false_positives:
        is_match = is_candidate & F.isnull("_stray")
        yield _split_by_condition(
            bloom_left_join(probed, false_positives, on), is_match, "_passed", "_stray"
        )


def _probe_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether each row's key passes a Bloom filter of the table's keys."""
    keys = table.select(
        *(
            F.col(quote_identifier(c)).try_cast(rows.schema[c].dataType).alias(c)
            for c in on
        )
    )
    n_words = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    key_hash = f"xxhash64({', '.join(map(quote_identifier, on))})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {n_words})")
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.withColumn(flag_col, might_contain).drop(*bloom_filter.columns)


def _split_by_condition(
    rows: DataFrame, condition: Column, *marks: str
) -> tuple[DataFrame, DataFrame]:
    return rows.filter(condition).drop(*marks), rows.filter(~condition).drop(*marks)
