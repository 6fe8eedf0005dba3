"""Removal of repeated passages against plain search. All texts are made up."""

import collections

import numpy as np
import pytest

from vitrine.llm import repeated_passages
from vitrine.llm.repeated_passages import anchored_runs, cut_repeated_passages
from vitrine.llm.suffix_levels import SuffixLevels


def letters(seed, n, of="abcdefgh é\n"):
    return "".join(np.random.default_rng(seed).choice(list(of), n))


def plain_spans(texts, length):
    counts = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = True
        yield np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()


def some_texts():
    base = letters(1, 3000)
    texts = [None, "", "a" * 700, "ab" * 90, "spam " * 300, base, base[100:900] + "X" + base[900:1500], base[2000:2199], base[2000:2200],
             base[2500:], "zz" + base[2500:], "q" * 199, "w" * 200, "w" * 200, "a" * 230 + base[5:230], "\0" * 300, "\0" * 199 + "b" + "\0" * 250]
    texts += [base[1000:1180] + letters(k, 60, "abc") for k in range(40)]  # share too little
    return texts + [letters(k, 40, "xyz") + base[1200:1450] + letters(k, 60, "abc") for k in range(100, 140)]


@pytest.mark.parametrize("common", [20_000, 20])
def test_cut_passages_equal_plain_search(spark, common):
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, at int, id string, size int")
    raw = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in cut_repeated_passages(docs, common=common).collect()}
    for i, spans in enumerate(plain_spans(raw, 200)):
        kept = bytes(b for k, b in enumerate(raw[i]) if not any(a <= k < e for a, e in spans))
        assert (got[i].n_bytes, got[i].spans, bytes(got[i].kept)) == (len(raw[i]), spans, kept)
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    one, two = letters(3, 400), letters(4, 300)
    rows = spark.createDataFrame([(None, one), (None, two), (1, one[50:]), (1, "short"), (1, "short")], "doc_id long, text string")
    got = sorted((r.n_bytes, len(r.kept)) for r in cut_repeated_passages(rows).collect())
    n, m = len(one.encode()), len(two.encode())
    assert got == sorted([(n, len(one[:50].encode())), (m, m), (len(one[50:].encode()), 0), (5, 5), (5, 5)])


def test_runs_cover_every_window_once_and_equal_windows_meet(monkeypatch):
    texts = [(t or "").encode() for t in some_texts()]
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    for chunk in (1 << 20, 700):
        monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
        keys, seen = {}, collections.Counter()
        for runs in anchored_runs(data, offsets, 200):
            for text, at, size, key, _, _ in zip(*runs):
                for i in range(at, at + size):
                    seen[text, i] += 1
                    assert keys.setdefault(texts[text][i:i + 200], key) == key
        assert seen == {(t, i): 1 for t, text in enumerate(texts) for i in range(len(text) - 199)}


def test_suffix_levels_find_matches_across_batches():
    rng = np.random.default_rng(6)
    index, windows = SuffixLevels(6), []
    for k in range(13):
        text = rng.integers(0, 3, rng.integers(10, 60)).astype(np.uint8)
        starts = np.arange(len(text) - 5)
        index.add(text, starts)
        windows += [bytes(text[i:i + 6]) for i in starts]
    counts = collections.Counter(windows)
    assert index.matched().tolist() == [counts[w] > 1 for w in windows]
    assert len(index.levels) <= 5
