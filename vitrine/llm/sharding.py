"""Sharding over fixed virtual slots.

A record's slot is a hash of its id: one of thousands, forever the same. A
small map says which shard each slot belongs to. At first slots are dealt out
in turn; ``rebalanced`` then edits the map, moving single slots from the
heaviest shard to the lightest until the bytes per shard are near equal, and
``with_new_shard`` fills one more shard from the others, moving nothing else.
Every version of the map is stored, so older shards can still be located.

Only slot totals (at most ``SLOTS`` rows) reach the driver.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import TableStore

SLOTS = 16384

#: Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 8


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    return [s % shards for s in range(slots)]


def _loads(slot_map: list[int], sizes: dict[int, int], shards: int) -> tuple[list[int], list[list[tuple[int, int]]]]:
    totals, members = [0] * shards, [[] for _ in range(shards)]
    for slot, size in sizes.items():
        totals[slot_map[slot]] += size
        members[slot_map[slot]].append((size, slot))
    return totals, [sorted(m) for m in members]


def rebalanced(slot_map: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """The map after moves that each bring the heaviest and the lightest shard
    closer; it ends when no single slot can."""
    slot_map = list(slot_map)
    totals, members = _loads(slot_map, sizes, shards)
    while True:
        heavy, light = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
        gap = totals[heavy] - totals[light]
        # A slot of half the gap is best.
        own = members[heavy]
        at = bisect_right(own, (gap // 2, SLOTS))
        fits = own[max(0, at - 1):at] + [x for x in own[at:at + 1] if 2 * x[0] - gap <= 0.9 * gap]
        if not gap or not fits:
            return slot_map
        size, slot = min(fits, key=lambda x: abs(gap - 2 * x[0]))
        own.remove((size, slot))
        insort(members[light], (size, slot))
        totals[heavy] -= size
        totals[light] += size
        slot_map[slot] = light


def with_new_shard(slot_map: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """The map for one more shard, numbered ``shards``: slots move only into it,
    always from the shard that is heaviest then, until it has its share."""
    slot_map = list(slot_map)
    totals, members = _loads(slot_map, sizes, shards)
    share, new = sum(totals) / (shards + 1), 0
    heap = [(-t, s) for s, t in enumerate(totals)]
    heapq.heapify(heap)
    while heap:
        total, shard = heapq.heappop(heap)
        at = bisect_right(members[shard], (share - new, SLOTS)) - 1
        if at < 0 or not members[shard][at][0]:
            continue
        size, slot = members[shard].pop(at)
        slot_map[slot], new = shards, new + size
        heapq.heappush(heap, (total + size, shard))
        if -total <= share:
            break
    return slot_map


def next_map(slot_map: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """The stored map edited for the sizes of today and a number of shards that
    may have changed. Only slots that balance the shards move."""
    known = max(slot_map) + 1
    # Slots of shards that are gone are dealt out again.
    slot_map = [shard if shard < shards else slot % shards for slot, shard in enumerate(slot_map)]
    for before in range(known, shards):
        slot_map = with_new_shard(slot_map, sizes, before)
    return rebalanced(slot_map, sizes, shards)


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias(id_col),
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col)), F.lit(slots)).cast("int").alias("virtual_slot"))


def _numbered(spark: SparkSession, values: list[int], name: str) -> DataFrame:
    listed = F.split(F.lit(",".join(map(str, values))), ",")
    rows = spark.range(1).select(F.posexplode(listed).alias("virtual_slot", name))
    return rows.withColumn(name, F.col(name).cast("long"))


def store_map(spark: SparkSession, folder: str, slot_map: list[int]) -> str:
    """Commits the map as the next version of ``slot_map``; earlier ones stay."""
    rows = _numbered(spark, slot_map, "shard").withColumn("shard", F.col("shard").cast("int"))
    return TableStore(spark, folder).write(rows, "slot_map")


def latest_map(store: TableStore) -> list[int] | None:
    """The newest stored map, or None before the first."""
    version = store.latest_version("slot_map")
    return version and [r.shard for r in store.read("slot_map", version).orderBy("virtual_slot").collect()]


def assign_shards(docs: DataFrame, folder: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size in bytes, CRC-32 of the text,
    ``virtual_slot``, ``shard`` and ``position`` (gapless from 0 in the shard).
    The slot map is stored as a new version of table ``slot_map`` in ``folder``.
    If the folder has one already, that is edited: after documents were added,
    or with another number of shards, only what balances the shards moves.

    Null texts count as empty. The id places a row, so repeated ids share one
    slot; rows without an id are placed by their text. An empty table gives an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = slotted(docs, id_col, text_col)
    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    store = TableStore(spark, folder)
    slot_map = next_map(latest_map(store) or first_map(shards), {s: t[0] for s, t in totals.items()}, shards)
    placed = store.read("slot_map", store_map(spark, folder, slot_map))

    # Positions: rows are numbered within their slot, and slots within their shard.
    before, starts = [0] * shards, [0] * SLOTS
    for slot, shard in enumerate(slot_map):
        starts[slot] = before[shard]
        before[shard] += totals.get(slot, (0, 0))[1]
    placed = placed.join(_numbered(spark, starts, "start"), "virtual_slot")
    in_slot = Window.partitionBy("virtual_slot").orderBy(F.col(id_col).asc_nulls_first(), "text_crc32", "size")
    return (rows.withColumn("rank", F.row_number().over(in_slot))
            .join(F.broadcast(placed), "virtual_slot")
            .select(id_col, "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("start") + F.col("rank") - 1).alias("position")))
