"""Skew-tolerant many-to-one joins and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words. All bits for a given key fall in the same word.
FILTER_WORDS = 2**19
_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have at most one row per join key.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if it is under the size threshold,
    and otherwise shuffles both sides and lets adaptive query execution split skewed partitions.

    Spark does not split a skewed join that shares its partitioning with an adjacent aggregate or
    window. Null-safe equality prevents that sharing, because it partitions by expressions of the
    keys rather than by the key columns themselves. Two consecutive lookups on the same keys would
    share partitioning again, so join their lookup tables to each other first.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    The first result contains every match plus some false positives, so it still needs an exact
    join. Only a Bloom filter of bounded size is broadcast; more keys just raise its false positive
    rate. Each result re-reads ``df``.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 32), FILTER_WORDS)
    bit_positions = (
        f"int(shiftright(_digest, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    hash_cols = {"_digest": key_hash, "_word": word_index}

    # Align the key types, since equal numbers of different types hash differently.
    cast_keys = keys_df.select(
        *(col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    bloom_df = (
        cast_keys.withColumns(hash_cols)
        .groupBy("_word")
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = df.withColumns(hash_cols).join(broadcast(bloom_df), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ascending ``order``.

    This uses an aggregate, so each task shuffles one row per key however many duplicates it has.
    """
    value_struct = struct(*(name for name in df.columns if name not in keys))
    first_row = min_by(value_struct, struct(*order)).alias("winner")
    return df.groupBy(*keys).agg(first_row).select(*keys, "winner.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str = "seq"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the highest ``version``; see :func:`first_per_key`."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    latest_row = max_by(value_struct, version).alias("winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*")
