"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest

from hearth.llm.components import components
from hearth.llm.near_duplicates import choose_bands, near_duplicates
from hearth.llm.repeated_passages import BlockPhrases, repeated_passages
from tests.llm.texts import ODD, prose, table


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _edited(text, places):
    words = text.split()
    for i in places:
        words[i] = "changed"
    return " ".join(words)


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 6), (7, 6)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bands_reach_the_wanted_recall():
    bands, rows = choose_bands(0.8, 0.999, 160)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 160
    with pytest.raises(ValueError):
        choose_bands(0.8, 0.999, 3)


def test_links_match_brute_force(spark):
    base = {i: prose(i, 120) for i in range(10, 22)}
    texts = {**ODD, **base}
    for i in range(40):
        # Chains and near misses: each copy of document 10 has up to nine changed words.
        texts[100 + i] = _edited(base[10], range(3, 3 + 11 * (i % 10), 11))
    texts[200], texts[201] = base[11], base[11].replace(" ", "\n")
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := _words(t)) else set() for i, t in texts.items()}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    leads = {i: i for i in sets}
    for _ in sets:
        leads = {i: min([leads[i], *(leads[j] for j in links[i])]) for i in sets}
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (leads[i], len(links[i])) for i in sets}


def test_large_neighbourhoods_are_compared_in_blocks(spark, monkeypatch):
    base = prose(3, 150)
    texts = {i: _edited(base, [i]) for i in range(60)}
    monkeypatch.setattr("hearth.llm.near_duplicates.BLOCK_DOCUMENTS", 7)
    found = near_duplicates(table(spark, texts)).collect()
    assert {(r["class_id"], r["n_links"], r["n_linked_texts"]) for r in found} == {(0, 59, 59)}


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(table(spark, {})).count() == 0
    rows = near_duplicates(table(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, None)])).collect()
    assert sorted(tuple(r) for r in rows if r["doc_id"]) == [(1, 1, 1, 1, 0), (1, 1, 1, 1, 0), (2, 2, 2, 0, 0)]
    assert [tuple(r) for r in rows if r["doc_id"] is None] == [(None,) * 5]


def _cut(texts, n):
    first = {}
    for i in sorted(texts):
        w = _words(texts[i])
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k : k + n]), i)
    out = {}
    for i, t in texts.items():
        w = _words(t)
        gone = {k + j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(n)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("block_bytes", [900, 10**7])
def test_repeated_passages_match_brute_force(spark, block_bytes):
    shared = prose(50, 30)
    texts = {**ODD, 6: "long " * 3000} | {i: prose(i, 40) for i in range(10, 30)}
    texts |= {30 + i: f"{prose(i, 5)} {shared} {prose(90 + i, 4)}\n{' '.join(shared.split()[i : i + 13])}" for i in range(9)}
    texts |= {60: texts[12], 61: texts[12] + " " + texts[13], 62: "long " * 500, 63: f"{texts[14]} {prose(99, 3)} {texts[12]}"}
    found = repeated_passages(table(spark, texts), block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == _cut(texts, 13)
    assert all(sum(f["words"] for f in r["factors"]) == r["n_removed"] for r in found)
    words = {i: _words(t) for i, t in texts.items()}
    for r in found:
        for f in r["factors"]:
            copy = words[f["source"]][f["source_start"] : f["source_start"] + f["words"]]
            assert f["source"] < r["doc_id"] and copy == words[r["doc_id"]][f["start"] : f["start"] + f["words"]]
    factors = {r["doc_id"]: [tuple(f) for f in r["factors"]] for r in found}
    assert factors[61] == [(0, 40, 12, 0), (40, 40, 13, 0)] and factors[63] == [(0, 40, 14, 0), (43, 40, 12, 0)]
    assert len(factors[62]) <= 500 / 13 + 1


def test_rows_without_an_id_stay_whole_and_cut_nothing(spark):
    rows = [(None, prose(1, 20)), (None, prose(1, 20)), (None, prose(2, 20)), (1, prose(1, 20)), (2, prose(1, 20)), (3, prose(2, 20))]
    found = repeated_passages(table(spark, rows), block_bytes=100).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (0, 0), (0, 0), (1, 0), (2, 20), (3, 0)]


def test_phrases_of_a_block_take_little_memory():
    texts = [" ".join(f"{i * 7919 + k:x}" for k in range(1000)) for i in range(1000)]
    block = pa.table({"doc": range(len(texts)), "text": texts})
    BlockPhrases.of(block.slice(0, 100), 13)
    tracemalloc.start()
    found = BlockPhrases.of(block, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.index) == 988 * len(texts)
    assert peak < 80 * len(found.index)


def test_repeated_passages_keep_spacing_and_other_columns(spark):
    long = prose(1, 20)
    rows = [(1, long), (2, f"new \n\n words {long}"), (None, None), (3, "a\tb")]
    found = repeated_passages(table(spark, rows), keep_spacing=True, carry=["source", "class_id"]).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == {1: long, 2: "new \n\n words", None: "", 3: "a\tb"}
    assert all(r["carried"]["class_id"] == "x" for r in found)
    assert repeated_passages(table(spark, {})).count() == 0
