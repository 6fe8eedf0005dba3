"""Repair of damaged conversations by their cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, the last by the assistant. Turns are read in order; for each
place in that pattern the cheapest edits so far are kept, and among equally
cheap ones those that come first in the alphabet. Edits are linked nodes, so all
candidates share what they have in common, and memory grows with the number of
turns, never with their texts: the repaired text is hashed on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places in the pattern: nothing yet, after system, after user, after assistant.
NEW, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NEW, "s"): SYSTEM, (NEW, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an inserted or renamed turn takes at each place.
NEXT_ROLE = {NEW: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
SOUND_PAIRS = {"su", "ua", "au"}

KEEP, INSERT, RENAME, DELETE = "KIRD"
COSTS = {KEEP: 0, INSERT: 2, RENAME: 2, DELETE: 3}
WHITE = " \t\n\x0b\x0c\r"


class Edits:
    """A string of edits: its last one, linked to the string before it. ``up``
    has the strings 1, 2, 4, ... edits shorter."""
    __slots__ = ("edit", "up", "size", "hash")

    def __init__(self, edit: str = "", before: "Edits | None" = None, hashed: int = 0):
        self.edit, self.hash, self.up = edit, hashed, []
        self.size = before.size + 1 if before else 0
        while before:
            self.up.append(before)
            before = before.up[len(self.up) - 1] if len(before.up) >= len(self.up) else None

    def then(self, edit: str, known: dict[int, list["Edits"]]) -> "Edits":
        """This string and one more edit. Equal strings become one node: ``known``
        finds them by rolling hash, and their ends are compared in case hashes collide."""
        hashed = (self.hash * 1_000_003 + ord(edit)) % ((1 << 61) - 1)
        for other in known.setdefault(hashed, []):
            if other.edit == edit and other.up[0] is self:
                return other
        known[hashed].append(node := Edits(edit, self, hashed))
        return node

    def __lt__(self, other: "Edits") -> bool:
        """Alphabetical order, by the first edit after the longest common beginning."""
        a, b = self.shortened(min(self.size, other.size)), other.shortened(min(self.size, other.size))
        if a is b:
            return self.size < other.size
        for k in range(len(a.up) - 1, -1, -1):
            if k < len(a.up) and a.up[k] is not b.up[k]:
                a, b = a.up[k], b.up[k]
        return a.edit < b.edit

    def shortened(self, size: int) -> "Edits":
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def __str__(self) -> str:
        out, node = [], self
        while node.size:
            out.append(node.edit)
            node = node.up[0]
        return "".join(reversed(out))


class ConversationAudit:
    """Faults and cheapest repair of one conversation, turn by turn."""

    def __init__(self):
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.turns, self.low, self.high, self.last_turn = 0, None, None, None
        self.seen, self.last = set(), None
        self.best = {NEW: (0, Edits(), sha256())}  # cost, edits and repaired text by place
        self._insert({})

    def _offer(self, found: dict, place: int, cost: int, edits: Edits, *text) -> None:
        old = found.get(place)
        if old is None or (cost, edits) < old[:2]:
            found[place] = (cost, edits, *text)

    def _insert(self, known: dict) -> None:
        for _ in range(3):  # no repair inserts more turns at one place
            for place, (cost, edits, text) in list(self.best.items()):
                role = NEXT_ROLE[place]
                to, cost = FOLLOWS[place, role[0]], cost + COSTS[INSERT]
                if to not in self.best or cost <= self.best[to][0]:
                    self._offer(self.best, to, cost, edits.then(INSERT, known), _with(text, place, role, ""))

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.turns += turn != self.last_turn
            self.low = turn if self.low is None else self.low
            self.high = self.last_turn = turn
        if self.last is not None:
            self.illegal += self.last + role[:1] not in SOUND_PAIRS
        self.last = role[:1]

        words = text.rstrip(WHITE)
        digest = blake2b(f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        blank, repeated = not words, digest in self.seen
        cut = not blank and not repeated and words[-1] not in ".!?"
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut

        known, found = {}, {}
        for place, (cost, edits, so_far) in self.best.items():
            self._offer(found, place, cost + COSTS[DELETE], edits.then(DELETE, known), so_far, place, None)
            if blank or repeated:
                continue
            if (to := FOLLOWS.get((place, role[:1]))) is not None:
                self._offer(found, to, cost + cut + COSTS[KEEP], edits.then(KEEP, known), so_far, place, role)
            new = NEXT_ROLE[place]
            self._offer(found, FOLLOWS[place, new[0]], cost + cut + COSTS[RENAME], edits.then(RENAME, known), so_far, place, new)
        self.best = {to: (cost, edits, so_far if kept is None else _with(so_far, place, kept, text))
                     for to, (cost, edits, so_far, place, kept) in found.items()}
        self._insert(known)

    def result(self) -> dict:
        cost, edits, text = min((self.best[p] for p in (NEW, ASSISTANT) if p in self.best), key=lambda b: b[:2])
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal,
                "cost": cost, "audit": str(edits), "repaired_sha256": text.hexdigest()}


def _with(text, place: int, role: str, line: str):
    """A hash of the text before and one more ``role:line``."""
    text = text.copy()
    text.update(("" if place == NEW else "\n").encode() + f"{role}:{line}".encode("utf-8", "surrogatepass"))
    return text


def repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits of ``audit``."""
    place = NEW
    for edit in audit:
        role, text = (NEXT_ROLE[place], "") if edit == INSERT else next(turns)
        if edit != DELETE:
            role = role if edit == KEEP else NEXT_ROLE[place]
            place = FOLLOWS[place, role[0]]
            yield role, text


def _named(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns of turns under fixed names. Null roles and texts become one space."""
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])


def _in_order(rows: DataFrame, *first) -> DataFrame:
    """Each conversation in one partition, by time; equal times by role and text."""
    return rows.repartition("id").sortWithinPartitions("id", *first, F.asc_nulls_first("turn"), "role", "text")


def audit_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, turns by their
    first fault (``blank``, ``duplicate`` of an earlier one, ``truncated``: no end
    mark), ``illegal`` neighbours, and the cheapest repair: its ``cost``, its
    edits (``audit``: Keep, Insert, Rename, Delete) and a hash of the repaired text.

    Blank and duplicate turns must be deleted; a truncated one that stays costs 1.
    Rows with a null id are one conversation. Null turn numbers come first. Other
    columns are ignored; an empty table gives an empty result.
    """
    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, name, done = None, None, []
        for batch in batches:
            for id_, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or id_ != name:
                    if now:
                        done.append({"id": name} | now.result())
                    now, name = ConversationAudit(), id_
                now.add(turn, role, text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema.set(0, batch.schema.field("id")))
                done = []
        if now:
            yield pa.RecordBatch.from_pylist([{"id": name} | now.result()], schema=schema.set(0, batch.schema.field("id")))

    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("id", pa.null()), *[(c, pa.int64()) for c in figures], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    rows = _in_order(_named(turns, id_col, turn_col, role_col, text_col))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(audited, f"id {kind}, {', '.join(f'{c} long' for c in figures)}, audit string, repaired_sha256 string")
    return out.withColumnRenamed("id", id_col)


def repair_conversations(
    turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The repaired turns of all conversations, numbered from 0: the id, ``turn``,
    ``role`` and ``text``. ``audits`` comes from ``audit_conversations`` on the same turns."""
    rows = _named(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(F.col(id_col).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = _in_order(rows.unionByName(heads), F.col("audit").isNull())  # a conversation's audit comes before its turns

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text", "audit"))))
        whole = ((name, turn, *said) for name, _, _, audit in turns
                 for turn, said in enumerate(repaired(audit, ((role, text) for _, role, text, _ in turns))))
        while part := list(islice(whole, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["id", "turn", "role", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(edited, f"id {kind}, turn long, role string, text string").withColumnRenamed("id", id_col)
