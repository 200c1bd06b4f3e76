"""Join utilities for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, pmod

from martwright.functions.parsing import quoted

# Number of 64-bit words in the bitmap used by `split_by_bloom_filter`.
BITMAP_WORDS = 1 << 20
# Number of histogram buckets that `has_hot_key` uses to detect skew.
KEY_HASH_BUCKETS = 1024
# Rows per key above which the child side of a join is worth splitting.
FANOUT_THRESHOLD = 10_000


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `df` to `other` so that adaptive query execution (AQE) can split the hot keys of `df`.

    Spark splits a skewed partition only when both sides of the join come directly from a shuffle and
    nothing downstream relies on its partitioning. A side that was just aggregated by the join key, the
    usual case here, reuses that aggregation's partitioning, which disables the optimization. Adding the
    key's hash to the join keys forces dedicated shuffles. No broadcast is forced: Spark chooses
    one when `other` is small. If both sides are unique on the key, a plain `join` is enough.

    `how` is "left", "inner", "semi" or "anti". The result has the columns of `df`, followed by the
    non-key columns of `other` for left and inner joins.
    """
    key = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[name] != right_types[name] for name in key):
        raise TypeError(
            f"The key {key} must have the same types on both sides, or equal values would hash apart."
        )
    key_columns = [quoted(name) for name in key]
    key_hash = f"hash({', '.join(key_columns)})"
    aliases = [f"_other_key_{index}" for index in range(len(key))]
    equality_op = "<=>" if nulls_match else "="

    # Spark would push a semi or anti join below the parsing of `df`, then re-parse the key for
    # partitioning, sorting and comparison. Wrapping the hash in a generator blocks this pushdown.
    left_hash = f"explode(array({key_hash}))" if how in ("semi", "anti") else key_hash
    left = df.selectExpr("*", f"{left_hash} AS _key_hash")
    right = other.selectExpr(
        f"{key_hash} AS _other_key_hash",
        *(f"{column} AS {alias}" for column, alias in zip(key_columns, aliases)),
        *(quoted(name) for name in other.columns if name not in key),
    )
    key_condition = " AND ".join(
        f"{column} {equality_op} {alias}" for column, alias in zip(key_columns, aliases)
    )
    joined = left.join(
        right, expr(f"_key_hash = _other_key_hash AND {key_condition}"), how
    )
    return joined.drop("_key_hash", "_other_key_hash", *aliases)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches on the columns of `keys`, without shuffling `df`.

    Each key sets one bit in a fixed-size broadcast bitmap. Possible matches still need an exact join:
    a million keys give a false positive rate of about 1 in 70. Nulls are treated as ordinary values.
    """
    if df.select(*map(quoted, keys.columns)).dtypes != keys.dtypes:
        raise TypeError(
            f"The key {keys.columns} must have the same types on both sides."
        )
    bit_position = f"pmod(xxhash64({', '.join(map(quoted, keys.columns))}), {64 * BITMAP_WORDS}) AS _place"
    word_index = expr("_place DIV 64")
    bit_mask = expr("shiftleft(1L, int(_place % 64))")
    bitmap = (
        keys.selectExpr(bit_position)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    probed = df.selectExpr("*", bit_position).join(
        broadcast(bitmap), word_index == col("_word"), "left"
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(is_set).drop("_place", "_word", "_bits"), probed.filter(
        ~is_set
    ).drop("_place", "_word", "_bits")


def left_join_children(
    parents: DataFrame, *child_joins: tuple[DataFrame, str]
) -> DataFrame:
    """Left-join `parents` to each child table on its join key, handling skew on either side.

    Spark cannot split skewed partitions on the right side of a left join. A child table with a hot key is
    therefore padded with a row of nulls for each unmatched parent key. An inner join then gives the same
    result and lets Spark split either side.
    """
    joined = parents
    for children, join_key in child_joins:
        children = children.dropna(subset=join_key)
        if not has_hot_key(children, join_key, FANOUT_THRESHOLD):
            joined = skew_join(joined, children, join_key)
            continue
        unmatched_keys = (
            parents.select(join_key)
            .distinct()
            .join(children.select(join_key).distinct(), join_key, "anti")
        )
        padded = children.unionByName(unmatched_keys, allowMissingColumns=True)
        joined = skew_join(joined, padded, join_key, "inner", nulls_match=True)
    return joined


def has_hot_key(df: DataFrame, key: str, threshold: int) -> bool:
    """Return whether `df` is too large to broadcast and any `key` value, including null, exceeds about `threshold` rows.

    Looks for a peak in a histogram of key hashes, which costs one column scan and a negligible shuffle.
    """
    if can_broadcast(df):
        return False
    histogram = df.groupBy(pmod(F.hash(quoted(key)), lit(KEY_HASH_BUCKETS))).count()
    counts = [count for _, count in histogram.collect()]
    return max(counts, default=0) - sum(counts) / KEY_HASH_BUCKETS > threshold


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is within the session's auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
