"""Filter interactions against applying the filters one by one. All texts are made up."""

import collections
import itertools
import re

import numpy as np

from vitrine.llm import term_matrix
from vitrine.llm.filter_audit import filter_interactions, text_filter_failures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_docs():
    rng = np.random.default_rng(12)
    texts = [None, "", " \n", "AB", "a\x1cb c", "x & y"]
    for k in range(80):
        words = [f"w{i}" for i in rng.integers(0, rng.choice([40, 5000]), rng.integers(60, 180))]
        text = " ".join(w.upper() if rng.random() < 0.5 and k % 3 == 0 else w for w in words)
        texts.append(text + ("#" if k % 5 == 0 else ""))
    texts += [texts[int(i)] for i in rng.integers(0, 80, 40)]
    ids = [*rng.permutation(len(texts) - 3).tolist(), None, None, 5]
    return [(i, t, [None, "", "en", "de"][int(rng.integers(4))]) for i, t in zip(ids, texts)]


def test_interactions_equal_filters_applied_in_turn(spark):
    docs = some_docs()
    labels = [(i, [1, 0, None][i % 3], i % 2) for i in range(0, 100)] + [(3, 1, 1)]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, n int, id string")
    got = filter_interactions(text_filter_failures(rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = collections.defaultdict(list)
    for i, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {f for f, bad in (("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)), ("D", re.search(r"[#$%&*|]", text)),
                                  ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("E", i is not None and smallest[text] < i)) if bad}
        parts[lang or ""].append((i, fails))
    want, shares = {}, collections.Counter()
    for part, own in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                out = [(i, x) for i, x in left if f in x]
                failing = sum(f in x for _, x in own)
                left = [(i, x) for i, x in left if f not in x]
                want[part, order, step] = (len(left), len(out), failing - len(out), sum(x == {f} for _, x in own),
                                           sum(i in good for i, _ in out), sum(i in toxic for i, _ in out))
                shares[part, f] += len(out)
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in got} == want
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got) and len(got) == len(want)
    assert text_filter_failures(rows.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_matrix_cells_are_word_counts(spark):
    texts = [t for _, t, _ in some_docs()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    names, cells = {}, {}
    for shard in term_matrix.term_matrix(docs).collect():
        ends, columns, counts = (term_matrix.unpacked(shard[c]) for c in ("ends", "columns", "counts"))
        for row, a, b in zip(shard.rows, [0, *ends], ends):
            cells[row.doc_id] = {shard.terms[c]: int(n) for c, n in zip(columns[a:b], counts[a:b])}
    for i, text in enumerate(texts):
        counts = collections.Counter(WORD.findall(text or ""))
        assert sorted(cells[i].values()) == sorted(counts.values())
    # A word has one number in all shards.
    for i, text in enumerate(texts):
        for j in range(i):
            shared = set(WORD.findall(text or "")) & set(WORD.findall(texts[j] or ""))
            assert len(cells[i].keys() & cells[j].keys()) == len(shared)


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(term_matrix, "PIECE", 7)
    assert b"".join(term_matrix._pieces(b"ab cdefghijk l  mn\to")).split() == [b"ab", b"cdefghijk", b"l", b"mn", b"o"]
    assert [w for p in term_matrix._pieces(b"ab cdefghijk l  mn\to") for w in p.split()] == [b"ab", b"cdefghijk", b"l", b"mn", b"o"]
