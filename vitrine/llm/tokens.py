"""Token ids of whole texts, by the ``tokenizers`` library.

Most words of a corpus are repeats. Where a tokenizer treats the words between
white space one by one, a text's ids are those of its words in a row, so each
distinct word is encoded once per worker and the rest is array work. Whether a
tokenizer does so is probed when it is loaded; if not, it gets whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered per worker, and the text bytes that are encoded at a time.
MAX_WORDS = 1_000_000
BLOCK_BYTES = 8 << 20

_LOADED: dict[str, "TextEncoder"] = {}

_PROBE = ["Ab, cd.", "x\ty\nz", "Éa É. (ñ)  q", "it's 42% ΑΣ, Σ."]


def encoder(tokenizer_json: str) -> "TextEncoder":
    """The encoder for a tokenizer file's content, kept while the worker lives."""
    if tokenizer_json not in _LOADED:
        _LOADED[tokenizer_json] = TextEncoder(tokenizer_json)
    return _LOADED[tokenizer_json]


def pieces_within(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, stop
        start = stop


class TextEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.apart: dict[str, bool] = {}
        same = lambda whole, parts: self._ids([whole])[0] == b"".join(self._ids(parts))
        self.by_word = all(same(t, t.split()) for t in _PROBE)
        self.lower = self.by_word and all(self._ids([t]) == self._ids([t.lower()]) for t in _PROBE)
        self.marks = ".," if self.by_word and same("ab.", ["ab", "."]) and same("éb,", ["éb", ","]) else ""
        # Where a word's last token is marked, many words can be encoded as one text.
        marked = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.closes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool) if marked and self.by_word else None
        if self.closes is not None:
            self.closes[marked] = True
        table = np.arange(256, dtype=np.uint8)
        table[[9, 10, 13]] = 32
        if self.lower:
            table[65:91] += 32
        self.table = table

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _new(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words of letters go 200 at a time, which halves the
        cost; a group whose marks don't tell its words apart goes one by one."""
        if self.closes is None:
            return self._ids(words)
        plain = [w for w in words if w.isalpha()]
        groups = [plain[i:i + 200] for i in range(0, len(plain), 200)]
        found = {}
        for group, raw in zip(groups, self._ids([" ".join(g) for g in groups])):
            ends = (np.flatnonzero(self.closes[np.frombuffer(raw, "<u4")]) + 1) * 4
            if len(ends) == len(group):
                found.update(zip(group, (raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, self._ids(rest)))
        return [found[w] for w in words]

    def _ends_apart(self, letters: set[str]) -> dict[str, bool]:
        """Whether words that end in each of ``letters`` have the same ids with a
        closing mark as before it. Not all do: some letters leave an accent
        behind in lower case, which joins the mark."""
        new = list(letters - self.apart.keys())
        probes = [self._ids([f"x{c}{m}" for c in new]) for m in ("", *self.marks)]
        marks = self._ids(list(self.marks))
        self.apart.update((c, all(a == stem + m for a, m in zip(marked, marks))) for c, stem, *marked in zip(new, *probes))
        return self.apart

    def _of_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words; a letters-only stem and its closing mark apart."""
        known, marks = self.known, self.marks
        if len(known) > MAX_WORDS:
            known.clear()
        marked = [w[-1:] in marks and w[:-1].isalpha() for w in words] if marks else [False] * len(words)
        apart = self._ends_apart({w[-2] for w, m in zip(words, marked) if m})
        split = [(w[:-1], w[-1]) if m and apart[w[-2]] else (w, "") for w, m in zip(words, marked)]
        new = list({p for pair in split for p in pair} - known.keys())
        known.update(zip(new, self._new(new)))
        return [known[a] + known[b] if b else known[a] for a, b in split]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and the number of ids of each text. A null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if not self.by_word:
            ids = self._ids(texts.to_pylist())
            return np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids], np.int64)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(self.table[raw]))
        split = pc.split_pattern(plain, " ")
        coded = split.flatten().dictionary_encode()
        words = self._of_words(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        flat, first = np.frombuffer(b"".join(words), "<u4"), np.cumsum(sizes) - sizes
        index = coded.indices.to_numpy()
        n = sizes[index]
        ends = np.cumsum(n)
        ids = flat[np.arange(ends[-1]) + np.repeat(first[index] - (ends - n), n)]
        upto = np.concatenate([[0], ends])
        last = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, np.diff(upto[last], prepend=0)
