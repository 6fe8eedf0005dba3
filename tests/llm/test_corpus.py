"""The corpus operators against plain Python over small rows. All texts are made up."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import chat, decontamination, near_duplicates, packing, quality_classifier, quality_rules, queries, sharding
from vitrine.llm import components, token_files, toxicity, url_filters
from vitrine.llm.common import shared_path
from vitrine.llm.fm_index import FMIndex
from vitrine.llm.set_trie import linked

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, id string, size int, kept boolean"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(["the", "of", "River", "stone", "and", "to", "lamp.", "élan", "Größe,", "walks", "in", "a"], n))


def some_texts():
    base = prose(1, 300)
    return [None, "", " \n\t ", "one", "two words", "Été ab\x1ccd", base, base, base.upper(), base + " more", prose(2, 40), "spam " * 400,
            "a line\na line\n\nb", prose(3, 6000), "x#*$ y%&| <z>", base.replace("stone", "rock", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = some_texts()
    rows = [(i, t, ["en", None][i % 2], "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)  # with columns that clash with the operators' own


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_figures(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(some_texts()):
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge_quality(none).count() == 0


def test_quality_rules_reject_what_is_far_from_its_language(spark):
    rows = [(i, prose(i, 80), "en") for i in range(30)] + [(99, " ".join(w + "%%%" for w in prose(5, 80).split()), "en")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_rare_languages_are_judged_by_their_own_reference(spark):
    # Made-up texts: 25 of 2,600 in Spanish, three in a language without a reference, one of them junk-like.
    spanish = lambda i: " ".join(np.random.default_rng(i).choice(["el", "los", "las", "y", "por", "monte", "agua", "se"], 60))
    rows = [(i, prose(i, 40), "en") for i in range(2572)] + [(3000 + i, spanish(i), "es") for i in range(25)]
    rows += [(4000 + i, " ".join(f"{k * 7 + i}%" for k in range(40)), "xx") for i in range(3)] + [(5000, " ".join(f"{k}%" for k in range(40)), "es")]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id >= 3000").collect()
    assert {r.doc_id for r in got if not r.base_failed and not r.kept} == {5000}
    assert sum(not r.base_failed for r in got) > 20


@pytest.mark.parametrize("block_size", [2000, 3])
def test_near_duplicates_equal_all_pairs(spark, none, block_size):
    texts = some_texts() + [prose(7, 200 + k) for k in range(12)] + ["a b c d e f g", "a b c d e f g h", "one"]
    for k in range(12):  # one word changed each
        words = prose(9, 250).split()
        words[k * 7] = "changed"
        texts.append(" ".join(words))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicate_components(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85, block_size=block_size).collect()}
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3) if words else 0)})
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_components(none).count() == 0


def test_no_task_holds_a_whole_block_of_texts_that_share_a_footer(spark, monkeypatch):
    # Made-up texts: 45 words of their own before one long footer; the last 40 repeat others but for a word.
    footer = " ".join(f"footer{k}" for k in range(60))
    texts = [" ".join(f"w{i}x{k}" for k in range(45)) + " " + footer for i in range(600)]
    texts += [texts[i * 7] + " more" for i in range(40)]
    largest, joined = [], near_duplicates._joined

    def watched(rows, *args):
        keys = [c for c in rows.columns if c not in ("id", "text", "parts")]
        largest.append(rows.groupBy(keys).count().agg(F.max("count")).first()[0] or 0)
        return joined(rows, *args)

    monkeypatch.setattr(near_duplicates, "_joined", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs, 4, 85, block_size=50).collect()}
    assert got == {i: i if i < 600 else (i - 600) * 7 for i in range(640)}
    assert max(largest) < 250


def test_near_duplicates_keep_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(rows).collect()
    assert sorted(str(r[2]) for r in got) == ["1", "1", "None", "None"]


def test_trie_connects_what_pairs_connect():
    rng = np.random.default_rng(3)
    for _ in range(30):
        base = rng.integers(0, 60, 40)
        sets = [np.unique(np.where(rng.random(40) < 0.06, rng.integers(0, 90, 40), base)) for _ in range(12)]
        def parts(pairs):
            of = list(range(12))
            for _ in range(12):
                for i, j in pairs:
                    of[i] = of[j] = min(of[i], of[j])
            return of
        every = [(i, j) for i in range(12) for j in range(12) if 100 * len(set(sets[i]) & set(sets[j])) >= 80 * len(set(sets[i]) | set(sets[j]))]
        assert parts(linked(sets, 80)) == parts(every)


def test_sets_that_have_met_are_not_compared_again():
    sets = [np.arange(k, k + 40, dtype=np.uint64) for k in (0, 1, 500, 501, 502, 900)]
    assert linked(sets, 80) == [(1, 0), (3, 2), (4, 2)]
    assert linked(sets, 80, [1]) == [(1, 0)]
    assert linked(sets, 80, [5]) == linked(sets, 80, []) == []


def test_each_round_of_a_component_search_moves_links_twice(spark, monkeypatch):
    moves, stored = [], components.stored

    def watched(df, label):
        moves.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return stored(df, label)

    monkeypatch.setattr(components, "stored", watched)
    path = [(i, i + 1) for i in range(10, 40)] + [(7, 3), (3, 7), (3, 3), (5, 7), (5, 7), (60, 50)]
    got = components.components(spark.createDataFrame(path, "a long, b long")).collect()
    assert sorted(got) == [(3, 3), (5, 3), (7, 3), *((i, 10) for i in range(10, 41)), (50, 50), (60, 50)]
    assert moves[0] == 3 and set(moves[1:]) == {2} and len(moves) < 8  # equal links meet once, at first


def test_fm_index_finds_every_place():
    rng = np.random.default_rng(4)
    line = np.append(rng.integers(0, 4, 400), 0)
    phrases = rng.integers(1, 5, (50, 4))
    index = FMIndex(line, sample=8)
    low, high = index.search(phrases, np.full(50, 4))
    for phrase, a, b in zip(phrases, low, high):
        places = [i for i in range(len(line) - 3) if (line[i:i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def test_benchmark_passages_equal_plain_search(spark, docs, none):
    items = [(1, prose(1, 300)[200:420]), (2, "two words"), (3, None), (4, "Lamp river"), (10, prose(3, 6000)[500:800]), (11, "unseen words only here")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, bench).collect()}
    phrases = collections.defaultdict(set)
    for name, text in items:
        w = PLAIN_WORD.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[i:i + 10])].add(str(name))
    for i, text in enumerate(some_texts()):
        words, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
        for phrase, names in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= names
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
        assert sum(b - a for a, b in got[i].spans) == len(hit)
    assert decontamination.find_benchmark_passages(none, bench).count() == 0
    assert decontamination.find_benchmark_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_a_benchmark_searched_in_parts_gives_the_same(spark, docs):
    items = [(k, prose(1, 300)[200 + 9 * k:420 + 9 * k]) for k in range(30)] + [(40, "Lamp river"), (41, None), (42, prose(3, 6000)[500:800])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    find = lambda **more: sorted(map(str, decontamination.find_benchmark_passages(docs, bench, **more).collect()))
    cut = lambda **more: sorted(map(str, decontamination.cut_benchmark_passages(docs, bench, **more).collect()))
    assert find(part_bytes=2000) == find() and cut(part_bytes=2000) == cut()
    assert len({r.doc_id for r in decontamination.cut_benchmark_passages(docs, bench).join(docs.select("doc_id", "text"), ["doc_id", "text"], "left_anti").collect()}) > 5


def test_cutting_keeps_the_rest():
    text = "Keep this. The (secret) answer, is here! And this."
    assert decontamination.without_spans(text, [[2, 7]]) == "Keep this. \n! And this."


def test_url_verdicts(spark):
    rules = url_filters.rule_table(spark, [*queries.CRAWL_RULES, ("casino", "block")])
    urls = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/17?x", "http://x.com/de", "http://x.com/de/?q", "http://example.org", None, "no url",
            "http://my-casino.net/a", "http://casinos.net/", "http://x.com/fr/#a", "http://notexample.org/es/", "http://my-casino.net/a"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/17", "example.org/en/1", "block"),
        2: ("x.com", "/de", None, "allow"), 3: ("x.com", "/de/", "com/de/", "block"), 4: ("example.org", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("my-casino.net", "/a", "casino", "block"),
        8: ("casinos.net", "/", None, "allow"), 9: ("x.com", "/fr/", "com/fr/", "allow"),
        10: ("notexample.org", "/es/", "org/", "allow"), 11: ("my-casino.net", "/a", "casino", "block")}


def fits(rule, host, path):
    own, slash, start = rule.partition("/")
    if slash:
        return (host == own or host.endswith("." + own)) and path.startswith("/" + start)
    return re.search(rf"(?<![a-z0-9]){re.escape(own)}(?![a-z0-9])", host) is not None


@pytest.mark.parametrize("broadcast", [True, False])
def test_url_verdicts_equal_trying_every_rule(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_filters, "BROADCAST_RULES", 100_000 if broadcast else 0)
    rng = np.random.default_rng(5)
    # Made-up hosts, paths and rules; marks of regular expressions stand for themselves.
    names, ends, parts = ["a", "b-c", "shop", "x1"], ["com", "org", "co.uk"], ["en", "De", "a+b", "(x)", "é", "p.q", ""]
    host = lambda: f"{rng.choice(names)}.{rng.choice(names)}.{rng.choice(ends)}"
    path = lambda n: "/" + "/".join(rng.choice(parts, n))
    rules = {host().split(".", int(rng.integers(3)))[-1] + path(rng.integers(1, 3)): str(rng.choice(["allow", "block"])) for _ in range(150)}
    rules |= {"shop": "block", "b-c": "allow"}
    pages = [(i, host(), path(rng.integers(0, 4))) for i in range(600)]
    table = spark.createDataFrame([(i, f"https://{h}{p}?q", "x", "y") for i, h, p in pages], "page_id long, url string, rule string, word string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(
        table, spark.createDataFrame([*rules.items(), (None, "block")], "rule string, verdict string")).collect()}
    for i, h, p in pages:
        best = min((r for r in rules if fits(r, h, p)), key=lambda r: ("/" not in r, -len(r), r), default=None)
        assert got[i] == (best, rules.get(best, "allow")), (h, p)
    assert url_filters.judge_urls(table.limit(0), url_filters.rule_table(spark, [("com/", "block")])).count() == 0
    with pytest.raises(ValueError):
        url_filters.judge_urls(table, url_filters.rule_table(spark, [("/-", "block")]))


def encoded(text, end_id):
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [end_id], "<u4")


def test_token_files_round_trip(spark, docs, none):
    path = shared_path(spark, "test")
    token_files.write_token_files(docs, path, TOKENIZER, end_id=2)
    at = 0
    for r in token_files.read_token_files(spark, path).orderBy("start").collect():
        ids = encoded(some_texts()[r.doc_id], 2)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)
    assert token_files.read_token_files(spark, path, start=at - 1).count() >= 1
    token_files.write_token_files(none, empty := shared_path(spark, "test"), TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_places_every_token_once(spark, docs, none):
    made = packing.pack_documents(docs, TOKENIZER, end_id=1, window=256)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.packed_pieces(made).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(some_texts()):
        assert b"".join(ids for _, ids in sorted(pieces[i])) == encoded(text, 1).tobytes()
    for own in sequences.values():
        total = 0
        for offset, length in sorted(own):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(none, TOKENIZER, end_id=1).count() == 0


def test_packing_plan_places_remainders_side_by_side():
    rng = np.random.default_rng(5)
    for window, top, n in ((64, 40, 5000), (64, 64, 300), (64, 20, 1), (8, 8, 50)):
        histogram = np.bincount(rng.integers(1, top, n), minlength=window + 1)
        rows, total = packing.plan(histogram, window)
        taken, ranks = np.zeros(total, int), collections.defaultdict(list)
        for length, a, b, position, stride in rows:
            ranks[length] += range(a, b)
            for begin in range(position, position + (b - a) * stride, stride):
                taken[begin:begin + length] += 1
        assert (taken == 1).all() and total == (histogram * np.arange(window + 1)).sum()
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(histogram[n])) for n in np.flatnonzero(histogram)}


def test_packing_does_not_depend_on_partitions(spark):
    # Made-up texts of 1 to 60 words; a third have 16 ids, four of which fill a window.
    texts = [(i, "the " * (15 if i % 3 == 0 else 1 + i * 7 % 60)) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    shapes = []
    for n in (1, 7):
        made = packing.packed_pieces(packing.pack_documents(docs.repartition(n), TOKENIZER, end_id=1, window=64)).collect()
        shapes.append(sorted(r.length for r in made))
        assert len({r.sequence_id for r in made}) <= sum(r.length for r in made) // 64 + 6
    assert shapes[0] == shapes[1] and len(shapes[0]) < 1.1 * len(texts)


def test_snapshots_collapse(spark, none):
    # Made-up turns: 2 and 3 are snapshots of 1, 4 differs at its end, 5 repeats 1.
    said = [("user", "hi"), ("assistant", "<|end|>"), ("user", None), (None, "bye")]
    rows = [(c, i, r, t) for c, n in ((1, 4), (2, 2), (3, 1), (5, 4)) for i, (r, t) in enumerate(said[:n])]
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "other"), (None, 0, "user", "alone"), (1, 0, "user", "hi")]
    got = {r.conv_id: (r.n_turns, r.n_snapshots, r.text) for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (4, 2), 4: (2, 1), None: (1, 1)}
    assert got[1][2].startswith("<|user|>\nhi\n<|end|>\n<|assistant|>\n< |end|>\n<|end|>\n")


def test_shards(spark, docs, none):
    folder = shared_path(spark, "test")
    many = docs.unionByName(spark.range(100, 3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), F.col("id").cast("int") % 50).alias("text"),
                                                          *[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[2:]]))
    rows = sharding.assign_shards(many, folder, shards=4).collect()
    size, places = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        places[r.shard].append(r.position)
    assert len(rows) == many.count() and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(size.values()) - min(size.values()) < 100
    assert {r.doc_id: r.text_crc32 for r in rows if r.doc_id < 100} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(some_texts())}
    assert sharding.assign_shards(none, folder, shards=4).count() == 0


def test_later_runs_edit_the_stored_slot_map(spark):
    folder = shared_path(spark, "test")
    texts = lambda n: spark.range(n).select(F.when(F.col("id") % 9 > 0, F.col("id")).alias("doc_id"), F.repeat(F.lit("é"), F.col("id").cast("int") % 70).alias("text"))

    def placed(docs, shards):
        """Shard and bytes of each slot in use."""
        slots, sizes = collections.defaultdict(lambda: [None, 0]), collections.Counter()
        for r in sharding.assign_shards(docs, folder, shards=shards).collect():
            sizes[r.shard] += r.size
            slots[r.virtual_slot] = [r.shard, slots[r.virtual_slot][1] + r.size]
        assert len(sizes) == shards and max(sizes.values()) - min(sizes.values()) < 0.05 * max(sizes.values())
        return slots

    def moved(old, new):
        """Share of the bytes in ``old`` that ``new`` has elsewhere."""
        return sum(size for slot, (shard, size) in old.items() if new[slot][0] != shard) / sum(size for _, size in old.values())

    first = placed(texts(4000), 4)
    assert placed(texts(4000), 4) == first
    grown = placed(texts(4400), 4)
    assert moved(first, grown) < 0.05
    wider = placed(texts(4400), 5)
    assert abs(moved(grown, wider) - 1 / 5) < 0.05
    assert abs(moved(wider, placed(texts(4400), 4)) - 1 / 5) < 0.05


def test_a_new_shard_takes_slots_only_into_itself():
    sizes = {s: 10 + s % 7 for s in range(0, sharding.SLOTS, 3)}
    old = sharding.rebalanced(sharding.first_map(5), sizes, 5)
    new = sharding.with_new_shard(old, sizes, 5)
    assert {b for a, b in zip(old, new) if a != b} == {5}
    assert abs(sum(n for s, n in sizes.items() if new[s] == 5) - sum(sizes.values()) / 6) < 50


def test_maximal_segments_equal_definition():
    rng = np.random.default_rng(5)
    for _ in range(40):
        line = np.where(rng.random(25) < 0.3, rng.integers(1, 5, 25), -1.0)
        at = np.flatnonzero(line > 0)

        def split(a, b):  # the best part of [a, b), then the rest on either side
            best = max(((line[i:j].sum(), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0, 0))
            return [] if best[0] <= 0 else [*split(a, best[2]), best[0], *split(best[3], b)]

        got = toxicity.maximal_segments(at.tolist(), line[at].tolist(), 1.0)
        assert sum(s for *_, s in got) == pytest.approx(sum(split(0, 25)))
        assert all(line[a:b].sum() == pytest.approx(s) for a, b, s in got)


def labelled(spark, bad):
    rows = [(i, (bad(prose(i, 60)) if i % 3 == 0 else prose(i, 60))) for i in range(600)]
    return (spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string"),
            spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(700, None)], "doc_id long, label int"))


def test_toxicity_of_held_out_documents(spark, none):
    docs, labels = labelled(spark, lambda t: t.replace("stone", "grobword", 1) + " Grobwordly!")
    model = toxicity.fit_lexicon(docs, labels, F.col("doc_id") < 400, label_col="label")
    scored = toxicity.score_toxicity(docs, model)
    wrong = scored.join(labels, "doc_id").where("doc_id >= 400 and (score >= 0.5) <> (label = 1)").count()
    assert wrong <= 4 and scored.count() == 602 and scored.where("score is null").count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_lexicon(none, labels, label_col="label")).where("score >= 0.5").count() == 0


def test_quality_of_held_out_documents(spark, none):
    docs, labels = labelled(spark, lambda t: t[:100] + t[100:].upper().replace(" ", "!! "))
    net = quality_classifier.fit_network(docs, labels, F.col("doc_id") < 400, label_col="label", per_class=150)
    scored = quality_classifier.score_quality(docs, net)
    wrong = scored.join(labels, "doc_id").where("doc_id >= 400 and (score >= 0.5) <> (label = 1)").count()
    assert wrong <= 4 and scored.where("score between 0 and 1").count() == 602
    assert quality_classifier.fit_network(none, labels, label_col="label") is None
    assert quality_classifier.score_quality(none, net).count() == 0


def test_item_digest(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rows = queries.document_benchmark_hits(spark, folder).where("not contaminated").select("items_sha256").distinct().collect()
    assert [r[0] for r in rows] == [hashlib.sha256(b"").hexdigest()]


def test_no_task_compares_a_whole_cluster_of_near_copies(spark, monkeypatch):
    # Made-up texts: near copies of one text, and ten that share only its first half.
    largest, apply = {}, near_duplicates._visits

    def watched(known, percent, block_size):
        groups = []
        join = type(known.groupBy("id")).applyInArrow

        def counted(grouped, function, schema):
            groups.append(grouped.count().agg(F.max("count")).first()[0] or 0)
            return join(grouped, function, schema)

        monkeypatch.setattr(type(known.groupBy("id")), "applyInArrow", counted)
        found = apply(known, percent, block_size)
        monkeypatch.setattr(type(known.groupBy("id")), "applyInArrow", join)
        largest[copies] = max(groups)
        return found

    monkeypatch.setattr(near_duplicates, "_visits", watched)
    base = [f"w{k}" for k in range(300)]
    for copies in (600, 1200):
        texts = [" ".join(base[:i % 300] + [f"x{i}"] + base[i % 300 + 1:]) for i in range(copies)]
        texts += [" ".join(base[:240] + [f"o{i}x{k}" for k in range(60)]) for i in range(10)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs, 4, 85, block_size=100).collect()}
        assert got == {i: 0 if i < copies else i for i in range(copies + 10)}
    assert max(largest.values()) < 250
