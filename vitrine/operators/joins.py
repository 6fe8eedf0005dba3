"""Joins against key sets, with broadcasting only behind a size check.

Fact tables here have hot keys (one customer or a few products can hold a
large share of all sales). Joining facts to a key set with a shuffle would
send every row of a hot key to one task. When the key set is small — checked
by counting it after it is materialized in the shared checkpoint folder — it
is broadcast, so the facts are not shuffled at all. Beyond the bound the
join is a normal shuffle join, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.checkpoints import checkpointed

# Largest key set broadcast to every task (rows of one or two id columns).
BROADCAST_KEY_ROWS = 2_000_000


def sized(keys: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> tuple[DataFrame, bool]:
    """Materializes a key set once and tells whether it fits the broadcast
    bound: (materialized keys, at most ``max_rows`` rows)."""
    keys = checkpointed(keys)
    return keys, keys.count() <= max_rows


def bounded_broadcast(keys: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Materializes a key set and marks it for broadcast if it has at most
    ``max_rows`` rows; otherwise returns it unmarked."""
    keys, fits = sized(keys, max_rows)
    return F.broadcast(keys) if fits else keys


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of a key column. Aggregation is partial per
    task first, so a hot key costs one row per task in the shuffle."""
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def missing_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child key values with no parent row, as column ``col``."""
    parents = distinct_keys(parent, field).withColumnRenamed(field, col)
    return distinct_keys(child, col).join(parents, col, "left_anti")


def rows_with_keys(df: DataFrame, col: str, keys: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``col`` is in the key set (a semi join): a
    broadcast join when the key set is within bound, else a salted one."""
    keys, fits = sized(keys.select(col), max_rows)
    if fits:
        return df.join(F.broadcast(keys), col, "left_semi").select(*df.columns)
    return salted_join(df, keys, col, df.columns, "left_semi").select(*df.columns)


def without_keys(df: DataFrame, col: str, keys: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not in the key set; NULLs stay.

    New rows mostly bring new keys. Beyond the broadcast bound, the key set is
    therefore first reduced to those that ``df`` has, which moves nothing but
    the keys, once. What is left is mostly small enough to broadcast, so
    ``df`` is filtered where it lies, however often the result is read."""
    keys, fits = sized(keys.select(col), max_rows)
    if not fits:
        keys, fits = sized(df.select(col).join(keys, col, "left_semi").distinct(), max_rows)
    return df.join(F.broadcast(keys) if fits else keys, col, "left_anti").select(*df.columns)


def flag_keys(df: DataFrame, col: str, keys: DataFrame, flag: str, fits: bool | None = None) -> DataFrame:
    """Adds boolean ``flag``: whether the row's ``col`` is in the key set.
    ``fits`` says the key set is already materialized and within the
    broadcast bound; when None, it is materialized and counted here."""
    marked = keys.select(col).withColumn(flag, F.lit(True))
    if fits is None:
        marked, fits = sized(marked)
    if fits:
        out = df.join(F.broadcast(marked), col, "left")
    else:
        out = salted_join(df, marked, col, df.columns, "left")
    return out.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins on ``keys`` where NULL matches NULL (a NULL date or category is
    a group of its own in the aggregates joined here). Spark plans the
    NULL-safe equalities as ordinary join keys."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


# Rows that a task gets where rows are told apart by ids.
TASK_ROWS = 500_000


def dealt(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Deals ``df``, of about ``rows`` rows, by ``cols`` to tasks of some
    ``TASK_ROWS`` rows.

    Ids take few bytes once compressed, so tasks of a set size in bytes would
    hold many millions of them in memory. Dealt before they are grouped, no
    task gets more as the table grows."""
    return df.repartition(max(1, -(-rows // TASK_ROWS)), *cols)


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Stacks DataFrames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A key holding at least this many rows of the large side is hot, and is
# spread over SALTS tasks. At most rows / HOT_KEY_ROWS keys can be hot, which
# bounds the hot-key set that is broadcast.
HOT_KEY_ROWS = 1_000_000
SALTS = 64

# Keys are first counted by this many groups of their hashes.
KEY_GROUPS = 1 << 16


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Values of ``key`` that at least ``hot_rows`` rows have, for broadcast.

    Rows are counted per group of keys, then per key in the groups that have
    enough of them, so no task holds a count for every key."""
    keyed = df.where(F.col(key).isNotNull()).select(key, F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("_group"))
    full = keyed.groupBy("_group").count().where(F.col("count") >= F.lit(hot_rows)).select("_group").collect()  # KEY_GROUPS at most
    counts = keyed.where(F.col("_group").isin([r._group for r in full])).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # Bounded by rows / hot_rows, and counted before it is broadcast.
    return bounded_broadcast(counts.where(F.col("_rows") >= F.lit(hot_rows)).select(key))


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by, how: str = "inner",
                hot_rows: int = HOT_KEY_ROWS, salts: int = SALTS, also=None) -> DataFrame:
    """Joins ``big`` to ``small`` (a few rows per key) on ``key`` without
    sending all rows of a hot key to one task.

    Rows of a hot key (see ``hot_keys``) get a salt from a hash
    of ``spread_by`` (a column or a list of columns; deterministic, so a
    retried task rebuilds the same rows); the hot keys' rows of ``small`` are
    repeated once per salt. Other keys join with salt 0, exactly as a plain
    join. ``also`` is a further condition on columns of both sides."""
    hot = hot_keys(big, key, hot_rows).withColumn("_hot", F.lit(True))
    spread = [spread_by] if isinstance(spread_by, str) else list(spread_by)
    # A null key matches nothing, but an outer join keeps its rows: spread them too.
    salt = F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts))).otherwise(F.lit(0))
    big_salted = big.join(hot, key, "left").withColumn("_salt", salt).drop("_hot")
    replicas = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.join(hot, key, "left").withColumn("_salt", F.explode(replicas)).drop("_hot")
    if also is None:
        return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
    small_salted = small_salted.withColumnsRenamed({key: "_key", "_salt": "_replica"})
    on = (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_replica")) & also
    return big_salted.join(small_salted, on, how).drop("_salt", "_key", "_replica")
