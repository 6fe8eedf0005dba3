"""Incremental loads and type-2 price history.

Incremental sales (high-water mark): a run loads only extract rows strictly
newer than the newest stored sale time, then replaces stored rows by id.
Late rows (at or before the mark, or without a time) are never loaded by an
incremental run; only a full rebuild picks them up.

Price history (type 2, by product and competitor): a run reduces the source
to its latest quote per key and compares it with the key's open version. A
new key opens a version; a changed price (NULL differs from any value)
closes the open version at ``as_of`` and opens a new one; an equal price or
an absent key changes nothing. Validity is run time, not collection time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.times import wall_time
from vitrine.operators.joins import dealt, without_keys

HISTORY_KEYS = ["id_produto", "nome_concorrente"]

HISTORY_COLUMNS = [
    "id_produto", "nome_concorrente", "preco_concorrente", "data_coleta",
    "scd_id", "updated_at", "valid_from", "valid_to",
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id_produto", T.LongType()),
        T.StructField("nome_concorrente", T.StringType()),
        T.StructField("preco_concorrente", T.DecimalType(18, 2)),
        T.StructField("data_coleta", T.TimestampNTZType()),
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)


def as_timestamp(value) -> dt.datetime:
    """A datetime from a datetime or an ISO text."""
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def high_water_mark(df: DataFrame, col: str = "data_venda"):
    """Largest non-NULL value of ``col`` (one scalar), or None when empty."""
    return df.agg(F.max(col)).first()[0]


def incremental_delta(source: DataFrame, mark, col: str = "data_venda") -> DataFrame:
    """Source rows strictly newer than ``mark`` (all rows when mark is None).
    The mark is a literal, so the filter reaches the Parquet scan."""
    if mark is None:
        return source
    return source.where(F.col(col) > wall_time(mark))


def incremental_skipped(source: DataFrame, mark, col: str = "data_venda") -> DataFrame:
    """Source rows an incremental run leaves out, with ``motivo``: 'sem_data'
    for a NULL time, 'tardia' for a time at or before the mark."""
    c = F.col(col)
    if mark is None:
        skipped = source.where(c.isNull())
    else:
        skipped = source.where(c.isNull() | (c <= wall_time(mark)))
    return skipped.withColumn("motivo", F.when(c.isNull(), F.lit("sem_data")).otherwise(F.lit("tardia")))


def incremental_upsert(target: DataFrame, delta: DataFrame, key: str = "id_venda") -> DataFrame:
    """Stored rows whose key is not in the delta, plus every delta row.

    A delta key replaces all stored rows with that key; repeated keys inside
    the delta are all kept."""
    keys = delta.where(F.col(key).isNotNull()).select(key).distinct()
    return without_keys(target, key, keys).unionByName(delta.select(*target.columns))


def latest_quotes(quotes: DataFrame, rows: int | None = None) -> DataFrame:
    """The latest quote per (id_produto, nome_concorrente): latest
    data_coleta, ties by higher price, NULLs lowest. Rows with a NULL key
    are left out.

    Quotes are dealt by key to tasks of a set size, for ``rows`` rows (those of
    ``quotes``, if not given). Prices of one time are compared before times
    are, so each step keeps plain values that Spark aggregates without sorting."""
    keyed = quotes.where(F.col("id_produto").isNotNull() & F.col("nome_concorrente").isNotNull())
    keyed = dealt(keyed.select(*HISTORY_KEYS, "preco_concorrente", "data_coleta"), quotes.count() if rows is None else rows, *HISTORY_KEYS)
    price, time = F.col("preco_concorrente"), F.col("data_coleta")
    best = keyed.groupBy(*HISTORY_KEYS, "data_coleta").agg(F.max(price).alias("preco_concorrente")).groupBy(*HISTORY_KEYS).agg(
        F.max_by(price, time).alias("_timed"), F.max(F.when(time.isNull(), price)).alias("_untimed"), F.max(time).alias("data_coleta"))
    return best.select(
        *HISTORY_KEYS, F.when(time.isNotNull(), F.col("_timed")).otherwise(F.col("_untimed")).alias("preco_concorrente"), "data_coleta")


def empty_history(spark) -> DataFrame:
    """A history with no versions yet."""
    return spark.createDataFrame([], HISTORY_SCHEMA)


def _version(valid_from, valid_to, prefix: str = "") -> list:
    """The columns of a version whose price and collection time are in the
    columns with ``prefix``. Its id follows from its key and its start."""
    scd_id = F.md5(F.concat_ws("|", F.col("id_produto").cast("string"), F.col("nome_concorrente"), valid_from.cast("string")))
    return [*[F.col(c) for c in HISTORY_KEYS], *[F.col(prefix + c).alias(c) for c in ("preco_concorrente", "data_coleta")],
            scd_id.alias("scd_id"), valid_from.alias("updated_at"), valid_from.alias("valid_from"), valid_to.cast("timestamp_ntz").alias("valid_to")]


def newest_versions(versions: DataFrame, rows: int) -> DataFrame:
    """The open version of each key, from all ``versions`` ever opened or from
    any of them that hold it: a version is only closed by opening the next one,
    so the newest is open. ``versions`` are dealt by key, for ``rows`` rows."""
    start = F.col("valid_from")
    newest = dealt(versions.select(*HISTORY_KEYS, "preco_concorrente", "data_coleta", "valid_from"), rows, *HISTORY_KEYS).groupBy(*HISTORY_KEYS).agg(
        F.max_by("preco_concorrente", start).alias("preco_concorrente"), F.max_by("data_coleta", start).alias("data_coleta"), F.max(start).alias("valid_from"))
    return newest.select(*_version(start, F.lit(None)))


def snapshot_changes(versions: DataFrame, quotes: DataFrame, as_of) -> DataFrame:
    """What one snapshot run at ``as_of`` changes: versions that it closes, and
    those that it opens for keys with a new or another price. ``versions`` must
    hold the open version of each key and may hold earlier ones.

    Versions and quotes are dealt by key alike, so each moves once and they meet
    where they are."""
    at = wall_time(as_timestamp(as_of))
    rows = versions.count() + quotes.count()
    opened = newest_versions(versions, rows).select(
        *HISTORY_KEYS, *[F.col(c).alias("_" + c) for c in ("preco_concorrente", "data_coleta", "valid_from")])
    known = F.col("_valid_from").isNotNull()
    changed = latest_quotes(quotes, rows).join(opened, HISTORY_KEYS, "left").where(
        ~known | ~F.col("preco_concorrente").eqNullSafe(F.col("_preco_concorrente")))
    old = F.when(known, F.struct(*_version(F.col("_valid_from"), at, "_")))
    new = F.struct(*_version(at, F.lit(None)))
    return changed.select(F.explode(F.array_compact(F.array(old, new))).alias("v")).select("v.*").select(*HISTORY_COLUMNS)


def snapshot_scd2(history: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Applies one snapshot run at ``as_of`` to a whole type-2 history: open
    versions with another price are closed, and new ones follow them."""
    changes = snapshot_changes(history.where(F.col("valid_to").isNull()), latest, as_of)
    closed = changes.where(F.col("valid_to").isNotNull()).select(*HISTORY_KEYS, "valid_from", F.col("valid_to").alias("_closed"))
    kept = history.join(closed, [*HISTORY_KEYS, "valid_from"], "left").withColumn("valid_to", F.coalesce("valid_to", "_closed"))
    return kept.select(*HISTORY_COLUMNS).unionByName(changes.where(F.col("valid_to").isNull()))


def price_change_counts(history: DataFrame) -> DataFrame:
    """Per key: versions, changes, first and current price, first validity."""
    return history.groupBy(*HISTORY_KEYS).agg(
        F.count(F.lit(1)).alias("versoes"),
        (F.count(F.lit(1)) - F.lit(1)).alias("mudancas"),
        F.min_by("preco_concorrente", "valid_from").alias("primeiro_preco"),
        F.max_by(
            "preco_concorrente", F.when(F.col("valid_to").isNull(), F.lit(1)).otherwise(F.lit(0))
        ).alias("preco_atual"),
        F.min("valid_from").alias("primeira_vigencia"),
    )


def price_volatility(history: DataFrame) -> DataFrame:
    """Per key: price changes and the largest relative change between versions
    that follow each other, in percent. A change from or to a NULL price, or
    from zero, counts but has no relative size."""
    before = F.lag("preco_concorrente").over(Window.partitionBy(*HISTORY_KEYS).orderBy("valid_from"))
    old, new = F.col("_old").cast("double"), F.col("preco_concorrente").cast("double")
    versions = dealt(history.select(*HISTORY_KEYS, "preco_concorrente", "valid_from"), history.count(), *HISTORY_KEYS)
    return versions.withColumn("_old", before).groupBy(*HISTORY_KEYS).agg(
        (F.count(F.lit(1)) - F.lit(1)).alias("mudancas"),
        F.max(F.when(old > 0, F.abs(new - old) / old * 100)).alias("maior_variacao_pct"),
    )


def version_diff(before: DataFrame, after: DataFrame, key: str = "id_venda", revenue: str = "receita_total") -> DataFrame:
    """Keys whose rows differ between two states of a table, with the rows and the
    revenue of either state. Rows are compared over all columns; their order
    doesn't matter, the number of identical ones does.

    Each row is reduced to a digest and its revenue where it lies. Those meet by
    key once, so what moves is the same however many rows changed."""
    # Null flags tell apart rows that hold the same values in other columns.
    digest = F.xxhash64(*before.columns, *[F.col(c).isNull() for c in before.columns])
    sides = [df.select(key, digest.alias("_digest"), F.col(revenue).alias("_revenue"), F.lit(sign).alias("_side")) for df, sign in ((before, -1), (after, 1))]
    rows = dealt(sides[0].unionByName(sides[1]), before.count() + after.count(), key)
    side = lambda sign, value: F.when(F.col("_side") == sign, value)
    compared = rows.groupBy(key).agg(
        F.sum(F.col("_digest").cast("decimal(20,0)") * F.col("_side")).alias("_difference"),
        F.count(side(-1, 1)).alias("linhas_anterior"), F.count(side(1, 1)).alias("linhas_atual"),
        F.sum(side(-1, F.col("_revenue"))).cast("decimal(38,2)").alias("receita_anterior"),
        F.sum(side(1, F.col("_revenue"))).cast("decimal(38,2)").alias("receita_atual"))
    found = compared.where("_difference <> 0 or linhas_anterior <> linhas_atual")
    change = F.when(F.col("linhas_anterior") == 0, "incluida").when(F.col("linhas_atual") == 0, "removida").otherwise("alterada")
    return found.select(key, change.alias("mudanca"), "linhas_anterior", "linhas_atual", "receita_anterior", "receita_atual")
