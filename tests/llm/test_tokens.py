"""Ids of whole texts against the tokenizers library. All texts are made up."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrine.llm.tokens import TextEncoder

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_random_texts_equal_the_library(name):
    rng = np.random.default_rng(1)
    path = os.path.join(FOLDER, name)
    ranges = [(0x20, 0x7F), (0xA0, 0x250), (0x250, 0x600), (0x900, 0xE00), (0x1100, 0x1200), (0x1E00, 0x2100), (0x3040, 0x3100), (0xAC00, 0xAD00),
              (0xFB00, 0xFB50), (0x1F600, 0x1F640)]
    common = list(" \t\n\r\x0b\x0c\x85 .,.,'-İıßΣσ̧́") + ["SERİ.", "BELEDİYESİ,", "ΑΣ.", "क़.", "it's", " "] * 3
    texts = [None, "", "SERİ. BELEDİYESİ, seri."]
    for _ in range(3000):
        made = [str(rng.choice(common)) if rng.random() < 0.5 else chr(int(rng.integers(*ranges[int(rng.integers(len(ranges)))]))) for _ in range(int(rng.integers(1, 40)))]
        texts.append("".join(made))
    # Letters before marks, and before white space.
    texts += [f"x{chr(c)}. y{chr(c)}, {chr(c)}" for c in range(0xC0, 0x3000) if chr(c).isalpha()]
    with open(path, encoding="utf-8") as file:
        ids, sizes = TextEncoder(file.read()).encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == want
