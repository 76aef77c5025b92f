"""Vectorised words and phrases equal the plain definition."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hearth.llm.words import phrases, slices, split_words

TEXTS = st.lists(st.none() | st.text(alphabet="abé \t\n\x0b\x1c .", max_size=30), max_size=8)


@given(TEXTS)
def test_words_and_phrases_match_a_plain_split(texts):
    words = split_words(pa.array(texts, pa.string()))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    data = words.data.tobytes()
    found = [data[a:b].decode() for a, b in zip(words.starts, words.ends, strict=True)]
    assert [found[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)] == plain
    hashes = words.hashes()
    assert len(set(hashes.tolist())) == len({w for row in plain for w in row})
    runs, at = phrases(hashes, words.offsets, 3)
    expected = [tuple(row[i : i + 3]) for row in plain for i in range(len(row) - 2)]
    assert len(at) == len(expected) and len(set(runs.tolist())) == len(set(expected))


@given(TEXTS, st.integers(1, 40))
def test_slices_cover_every_row_once(texts, size):
    assert [i for a, b in slices(pa.array(texts, pa.string()), size) for i in range(a, b)] == list(range(len(texts)))
