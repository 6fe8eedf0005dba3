"""Near duplicates: Jaccard join of documents on their word n-grams.

A prefix tree over a whole corpus fits no task, so documents first meet in
blocks, then each block is joined exactly by a prefix tree (``set_trie``).

1. One pass over the texts gives each document's n-gram set as 64-bit hashes:
   its size, a 128-bit digest and 64 signatures. Documents with equal sets are
   one class from here on, however many they are.
2. A signature covers the lowest few hashes in one part of the hash range. Sets
   that are similar enough agree in many of theirs: at the threshold itself a
   pair misses all with a probability under one in a million. Texts that only share a
   passage hardly ever agree in one.
3. Classes that agree in a signature are tied to the least of them, and the
   components of these ties are the blocks. Sets travel once.
4. A block beyond ``block_size`` is dealt to several tasks. All of them also get
   the same few pivots, which tie the parts of one component together. Classes
   of different components that agree in several signatures then meet: the one
   of the smaller component visits the other's part. Parts with many visitors
   take them in groups, so no task ever holds a whole block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from xxhash import xxh3_64_digest

from vitrine.llm.common import stored
from vitrine.llm.components import components
from vitrine.llm.set_trie import linked

#: By least set size: parts of the hash range, permutations, hashes per signature.
LEVELS = [(1536, 64, 1, 7), (768, 32, 2, 7), (384, 16, 4, 7), (192, 8, 8, 7), (96, 4, 16, 6), (48, 2, 32, 6), (24, 1, 64, 5), (1, 1, 64, 4)]
ODD = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
PRIME = np.uint64(0x9E3779B97F4A7C15)
PIVOTS = 64

#: Signatures of a level, and n-grams that a document of a block has on average at most.
SIGNATURES = 64
MEAN_GRAMS = 4000

#: Neighbouring signatures by which the members of a very common one are split.
NEIGHBOURS = 16


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * PRIME
    return h ^ (h >> np.uint64(29))


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """The set of n-grams of a text's words (A-Z in lower case) as ascending
    64-bit hashes. Fewer words are one n-gram; no words, none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        grams = _mixed(grams * PRIME + h[k:len(h) - n + 1 + k])
    grams.sort()
    return grams[np.append(True, grams[1:] != grams[:-1])]


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Signatures at the level of the set's size, and at that of the smallest
    set it may be linked with: ``SIGNATURES`` each, 0 where there is none."""
    level = lambda size: next(i for i, row in enumerate(LEVELS) if size >= row[0])
    fewer = int(percent < 85)  # less similar sets agree in fewer hashes
    out = []
    for i in {level(len(grams)), level(max(1, -(-len(grams) * percent // 100)))}:
        _, parts, rounds, take = LEVELS[i]
        take -= fewer
        shuffled = np.sort(_mixed(grams[None] * ODD[:rounds, None]), axis=1)
        # All parts of all permutations lie one after the other.
        part = (shuffled >> np.uint64(65 - parts.bit_length())).astype(np.int64) if parts > 1 else np.zeros(shuffled.shape, np.int64)
        held = np.bincount((part + parts * np.arange(rounds)[:, None]).ravel(), minlength=SIGNATURES)
        end, shuffled = np.cumsum(held), shuffled.ravel()
        at = end - held + np.arange(take)[:, None]
        low = np.where(at < end, shuffled[np.minimum(at, len(shuffled) - 1)], np.uint64(0))
        sign = (np.arange(parts) + 1000 * (64 * i + np.arange(rounds)[:, None])).ravel().astype(np.uint64)
        for row in low:
            sign = _mixed(sign * PRIME + row)
        # Parts with hardly any hash would agree by chance.
        out.append(np.where(held >= min(4, len(grams)), sign, np.uint64(0)))
    return np.concatenate(out).view(np.int64)


def _sketched(docs: DataFrame, n: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                sets = [ngram_hashes(t.as_py(), n) for t in part.column(1)]
                signs = [signatures(s, percent) if len(s) else np.empty(0, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     pa.array(signs, pa.list_(pa.int64())), pa.array([s.astype("<u2").tobytes() for s in signs], pa.binary())],
                    ["id", "size", "digest", "signatures", "marks"])

    return docs.mapInArrow(sketch, "id long, size long, digest binary, signatures array<long>, marks binary")


def _visits(known: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Which classes (``id``) of large blocks have to visit which other ``part``:
    where a class of another component agrees with them in several signatures.

    ``known`` has the ``block``, ``part``, ``component`` and its ``members`` of
    each class, its ``signatures`` and ``marks``. Similar pairs agree in fewer
    signatures with a probability of one in a million.

    Of the components that share a signature, the largest stays at home: its
    classes meet the others part by part, so a group has one part of it at most.
    """
    least = 5 if percent >= 85 else 3
    met = known.select("id", "part", "component", "members", "marks", F.posexplode("signatures").alias("place", "signature")).where("signature <> 0")
    # Two bytes a signature; those of the level that this one belongs to.
    met = met.withColumn("marks", F.expr(f"substring(marks, {2 * SIGNATURES} * (place div {SIGNATURES}) + 1, {2 * SIGNATURES})"))
    sharing = met.groupBy("signature", "component").agg(F.max("members").alias("members"), F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    sharing = sharing.groupBy("signature").agg(
        F.max(F.struct("members", "component", "parts")).alias("top"), F.count("*").alias("components"), F.sum("n").alias("n"))
    met = met.join(sharing.where("components > 1").select("signature", "top", "n"), "signature")
    step = F.explode(F.when(F.col("n") > 4 * block_size, F.sequence(F.lit(1), F.lit(NEIGHBOURS))).otherwise(F.array(F.lit(0))))
    met = met.withColumn("step", step)
    beside = F.expr(f"substring(marks, 2 * ((place + step) % {SIGNATURES}) + 1, 2)")
    met = met.withColumn("beside", F.when(F.col("step") > 0, beside).otherwise(F.lit(b"")))
    met = met.withColumn("hosts", F.col("component") == F.col("top.component"))
    met = met.withColumn("at", F.explode(F.when(F.col("hosts"), F.array("part")).otherwise(F.concat(F.array(F.lit(-1)), "top.parts"))))

    def meet(group: pa.Table) -> pa.Table:
        ids, parts, component, members, hosts = (group.column(c).to_numpy() for c in ("id", "part", "component", "members", "hosts"))
        marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), "<u2").reshape(len(ids), -1)
        order = np.lexsort((component, members, hosts))  # visitors come before their hosts
        ids, parts, component, marks, hosts = ids[order], parts[order], component[order], marks[order], hosts[order]
        first, found = int(np.searchsorted(hosts, True)), set()
        at_home = group.column("at")[0].as_py() >= 0
        for i in range(first):
            others = np.arange(first, len(ids)) if at_home else np.flatnonzero(component[i + 1:] != component[i]) + i + 1
            near = others[np.count_nonzero(marks[others] == marks[i], axis=1) >= least]
            found.update((int(ids[i]), int(p)) for p in np.unique(parts[near]))
        return pa.table({"id": pa.array([i for i, _ in found], pa.int64()), "part": pa.array([p for _, p in found], pa.int32())})

    met = met.select("signature", "step", "beside", "at", "id", "part", "component", "members", "hosts", "marks")
    return met.groupBy("signature", "step", "beside", "at").applyInArrow(meet, "id long, part int").distinct()


def _joined(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) within each group of ``block``, ``part`` and ``visitors``, from
    each id to the least of its component there. Only rows that ``ask`` look for
    others: those that have met before need not be compared again."""
    def join(group: pa.Table) -> pa.Table:
        names, texts = group.column("id").to_pylist(), group.column("text")
        order = sorted(range(len(names)), key=names.__getitem__)
        asking = np.flatnonzero(group.column("ask").to_numpy()[order]).tolist()
        pairs = linked([ngram_hashes(texts[i].as_py(), n) for i in order], percent, asking)
        names.sort()
        return pa.table({"a": pa.array([names[i] for i, _ in pairs], pa.int64()), "b": pa.array([names[j] for _, j in pairs], pa.int64())})

    return texts.groupBy("block", "part", "visitors").applyInArrow(join, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block_size: int = 2000,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its n-gram
    set) and ``component_id``, the smallest id that links reach. Two documents
    link if their sets' Jaccard similarity is at least ``percent`` / 100.

    Texts without words, nulls included, link with nothing. Rows that repeat an
    id with different texts are kept, but joined by one of them only. A null id
    stays null. Other columns are ignored; an empty table gives an empty
    result. The id column must be integer.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketched(rows, n, percent), "sketches")
    classes = sketches.where("size > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("class"), F.first("size").alias("size"))
    classes = stored(classes, "classes")

    # Classes that share a signature hang on the least of them.
    sketched = sketches.join(classes.select("digest", F.col("class").alias("id")), ["digest", "id"])
    signed = sketched.select("id", F.posexplode("signatures").alias("place", "signature")).where("signature <> 0")
    hub = F.min("id").over(Window.partitionBy("signature"))
    agreeing = signed.select(F.col("id").alias("a"), hub.alias("b")).where("a <> b")
    blocks = components(agreeing).withColumnRenamed("component", "block")
    grams = classes.groupBy(F.col("class").alias("id")).agg(F.max("size").alias("size"))
    filled = F.greatest(F.count("*") / block_size, F.sum("size") / (block_size * MEAN_GRAMS))
    sizes = blocks.join(grams, "id").groupBy("block").agg(F.ceil(filled).cast("int").alias("parts"))
    blocks = stored(blocks.join(sizes, "block"), "blocks")

    texts = rows.join(blocks, "id").dropDuplicates(["id"])
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts") * block_size) < PIVOTS
    dealt = texts.withColumn("part", F.explode(F.when((F.col("parts") > 1) & pivot, every).otherwise(F.array(own))))
    links = stored(_joined(dealt.withColumns({"visitors": F.lit(0), "ask": F.lit(True)}), n, percent), "links")
    large = blocks.where("parts > 1").withColumn("part", own)
    if not large.isEmpty():
        known = large.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        # Blocks that are one component by now are done.
        open_blocks = known.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        known = stored(known.join(open_blocks.select("block"), "block").drop("parts"), "known")
        members = known.groupBy("component").agg(F.count("*").alias("members"))
        signs = sketched.select("id", "signatures", "marks").dropDuplicates(["id"])
        visits = _visits(known.join(members, "component").join(signs, "id"), percent, block_size)
        visits = stored(visits.join(large.select("id", "block", F.col("part").alias("home")), "id").where("part <> home").drop("home"), "visits")
        groups = visits.groupBy("block", "part").agg(F.ceil(F.count("*") / block_size).cast("int").alias("groups"))
        texts = texts.where("parts > 1").select("id", "text", "block", own.alias("part"))
        hosts = texts.join(groups, ["block", "part"]).withColumn("visitors", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        guests = texts.drop("block", "part").join(visits, "id").join(groups, ["block", "part"])
        guests = guests.withColumn("visitors", F.pmod(F.xxhash64("id", F.lit(2)), F.col("groups")).cast("int"))
        met = hosts.withColumn("ask", F.lit(False)).unionByName(guests.withColumn("ask", F.lit(True)))
        links = links.unionAll(_joined(met, n, percent))

    found = components(links).withColumnRenamed("id", "class")
    named = classes.join(found, "class", "left").select("digest", F.coalesce("component", "class").alias("component"))
    return sketches.select("id", "size", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
