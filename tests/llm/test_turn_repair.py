"""Conversation repair against a search of all edits. All turns are made up for the test."""

import hashlib
import itertools
import re

import numpy as np

from vitrine.llm.turn_repair import Edits, audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit int, id string"


def fault(rows, i):
    role, text = rows[i]
    words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
    if not words:
        return "blank"
    if (role, text) in rows[:i]:
        return "duplicate"
    return "" if words[-1] in ".!?" else "truncated"


def cheapest(rows):
    """Cost, edits and repaired text of the best of all edit sequences with up to two inserted turns at a place."""
    best = None
    faults = [fault(rows, i) for i in range(len(rows))]
    inserted = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    options = [[("D", 3, None)] + ([] if f in ("blank", "duplicate") else [
        ("K", f == "truncated", r), ("R", 2 + (f == "truncated"), "user"), ("R", 2 + (f == "truncated"), "assistant")]) for f, (r, _) in zip(faults, rows)]
    names = {"u": "user", "a": "assistant"}
    for gaps in itertools.product(inserted, repeat=len(rows) + 1):
        extra = 2 * sum(map(len, gaps))
        if best and extra > best[0]:
            continue
        for chosen in itertools.product(*options):
            cost = extra + sum(c for _, c, _ in chosen)
            if best and cost > best[0]:
                continue
            audit, said = "I" * len(gaps[0]), [(names[r], "") for r in gaps[0]]
            for (edit, _, role), (_, text), gap in zip(chosen, rows, gaps[1:]):
                audit += edit + "I" * len(gap)
                said += ([(role, text)] if edit != "D" else []) + [(names[r], "") for r in gap]
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in said)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, said)
    return best


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = np.random.default_rng(8)
    said = {c: [(str(rng.choice(["system", "user", "assistant", "tool"], p=[0.15, 0.4, 0.35, 0.1])),
                 str(rng.choice(["Yes.", "No!", "so it", "well? ", " ", "Ok.", "a.b"]))) for _ in range(rng.integers(1, 5))] for c in range(120)}
    rows = [(c, t, r, x, 1, "x") for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(turns)
    made = {}
    for r in repair_conversations(turns, audits).orderBy("conv_id", "turn").collect():
        made.setdefault(r.conv_id, []).append((r.role, r.text))
    for r in audits.collect():
        own = said[r.conv_id]
        cost, audit, repaired = cheapest(own)
        assert (r.cost, r.audit, made.get(r.conv_id, [])) == (cost, audit, repaired)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        faults = [fault(own, i) for i in range(len(own))]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_nulls_gaps_long_and_empty(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 9, "assistant", "Yes."), (None, 9, "assistant", "Yes.")]
    rows += [(7, None, "user", "x")] + [(8, t, ["user", "assistant"][t % 2], f"Turn {t}.") for t in range(5000)]
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    assert (got[None].gaps, got[None].blank, got[None].duplicate, got[None].audit, got[None].cost) == (5, 1, 1, "DKKD", 6)
    assert (got[7].gaps, got[7].truncated, got[7].audit, got[7].cost) == (0, 1, "D", 3)
    assert (got[8].audit, got[8].cost, got[8].illegal) == ("K" * 5000, 0, 0)
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == 0 and repair_conversations(none, audit_conversations(none)).count() == 0


def test_edit_strings_compare_like_texts():
    rng = np.random.default_rng(9)
    texts = ["".join(rng.choice(list("DIK"), rng.integers(0, 12))) for _ in range(60)]
    known, nodes, root = {}, [], Edits()
    for text in texts:
        node = root
        for edit in text:
            node = node.then(edit, known)
        nodes.append(node)
        assert str(node) == text
    assert all((a < b) == (x < y) and (a is b) == (x == y) for a, x in zip(nodes, texts) for b, y in zip(nodes, texts))
