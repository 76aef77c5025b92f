"""Benchmark leaks, nearest vectors and source mixing against plain computations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hearth.llm.benchmark_leaks import benchmark_leaks, edits_in_band
from hearth.llm.nearest_vectors import CentroidGraph, balanced_centroids, nearest_vectors
from hearth.llm.source_mix import cyclic_weights, mix_sources
from tests.llm.texts import ODD, prose, table


def _typos(text, n, seed):
    rng, chars = random.Random(seed), list(text)
    for _ in range(n):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice(["", "zz", "q"])
    return "".join(chars)


def _edits(a, b):
    """Fewest edits from ``a`` to any stretch of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_banded_alignment_matches_the_full_table():
    for seed in range(40):
        item = prose(seed, 6)
        text = f"{prose(seed + 1, 3)} {_typos(item, seed % 7, seed)} {prose(seed + 2, 3)}"
        found = edits_in_band(item.encode(), text.encode(), -len(item), len(text), len(item))
        assert found[0] == _edits(item, text)


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = {i: prose(1000 + i, 25) for i in range(6)}
    bench = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "tiny"), (0, items[0])], "item_id long, text string")
    texts = {**ODD, **{i: prose(i, 200) for i in range(10, 40)}}
    planted = set()
    for i, item in items.items():
        for k, version in enumerate((item, item.upper().replace(" ", ",\n"), _typos(item, 8, i))):
            texts[100 + 10 * i + k] = f"{prose(300 + i, 30)} {version} {prose(400 + k, 30)}"
            planted.add((100 + 10 * i + k, i))
    rows = benchmark_leaks(table(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == planted
    exact = [r for r in rows if r["doc_id"] % 10 == 0]
    assert all(r["edits"] == 0 and items[r["item_id"]] in texts[r["doc_id"]].encode()[r["start_byte"] : r["end_byte"]].decode() for r in exact)
    # Items sent in several blocks give the same result, and empty tables none.
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(table(spark, texts), bench, block_bytes=400).collect()} == planted
    assert benchmark_leaks(table(spark, {}), bench).count() == 0
    assert benchmark_leaks(table(spark, texts), bench.where("item_id > 49")).count() == 0


def test_leaks_equal_a_comparison_of_all_pairs(spark):
    """Short texts and items that repeat themselves, each pair aligned in full."""
    rng = random.Random(6)
    items = {i: rng.choice(["ab", "ba ", "abc d"]) * rng.randrange(8, 20) + prose(i, 2) for i in range(12)} | {20: "zz", 21: "tiny bit"}
    texts = {i: f"{prose(i, 3)} {_typos(items[i % 12], rng.randrange(6), i)} {prose(i + 1, 2)}" for i in range(60)} | {70: "A tiny, bit!", 71: "tiny bits", 72: "zzz"}
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in benchmark_leaks(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()}

    def plain(text):
        return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())

    expected = {}
    for i, item in items.items():
        wanted = plain(item)
        budget = max(0, min(int(len(wanted) * 0.08), (len(wanted) - 10) // 10))
        for j, text in texts.items():
            edits = _edits(wanted, plain(text)) if len(wanted) >= 10 else 99 * (f" {wanted} " not in f" {plain(text)} ")
            if edits <= budget:
                expected[j, i] = edits
    assert found == expected and (70, 21) in found


def test_long_repetitive_texts_are_searched_in_bounded_memory():
    import tracemalloc

    import pyarrow as pa

    from hearth.llm.benchmark_leaks import ItemIndex, _leaks

    index = ItemIndex.of([1, 2], ["0" * 200, "0" * 150 + "1" * 50], 10, 0.08)
    tracemalloc.start()
    found = _leaks(index, pa.array(["0" * 400_000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 0, 0, 200)] and peak < 600_000_000


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).astype("float32").tolist(), 0) for i in range(60)]
    rows += [(100 + i, [1.0, 2.0, 3.0, 4.0], 0) for i in range(40)]
    odd = [(200, None, 0), (201, [0.0] * 4, 0), (202, [1.0, None, 1.0, 1.0], 0), (203, [float("nan")] * 4, 0), (204, [1.0], 0), (None, [1.0] * 4, 0)]
    found = {}
    table_ = _vectors(spark, rows + odd)
    for r in nearest_vectors(table_, table_.where("vec_id % 20 = 0"), neighbours=7).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = {i: np.array(v, np.float64) for i, v, _ in rows}
    assert set(found) == {i for i in exact if i % 20 == 0}
    for query, got in found.items():
        best = sorted((-float(exact[query] @ v), i) for i, v in exact.items() if i != query)[:7]
        assert [(r, i) for r, i, _ in sorted(got)] == [(k + 1, i) for k, (_, i) in enumerate(best)]
        assert [s for *_, s in sorted(got)] == pytest.approx([-s for s, _ in best])
    assert nearest_vectors(table_.limit(0), table_).count() == 0


def test_recall_with_many_lists(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(30, 16))[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 16)) * 0.5).astype("float32")
    table_ = _vectors(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)])
    rows = nearest_vectors(table_, table_.where("vec_id % 40 = 0"), list_size=100).collect()
    counts = Counter(r["query_id"] for r in rows)
    assert len(counts) == 100 and set(counts.values()) == {20}
    x = x.astype(np.float64)
    hits = 0
    for query in counts:
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len({r["vec_id"] for r in rows if r["query_id"] == query} & set(np.argsort(-scores)[:20].tolist()))
    assert hits / 2000 >= 0.9


def test_many_centroids_are_fitted_in_two_levels(monkeypatch):
    monkeypatch.setattr("hearth.llm.nearest_vectors.CLUSTERS", 50)
    points = np.random.default_rng(5).normal(size=(4000, 4))
    centres = balanced_centroids(points, 700)
    sizes = np.bincount(((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1), minlength=700)
    assert centres.shape == (700, 4) and np.isfinite(centres).all() and sizes.max() < 40


def test_graph_search_finds_near_centroids():
    centres = np.random.default_rng(3).normal(size=(600, 8))
    points = centres[:50] + 0.01
    found, distance = CentroidGraph.of(centres).search(points, 5)
    assert (found[:, 0] == np.arange(50)).mean() >= 0.95 and (np.diff(distance, axis=1) >= 0).all()


def _plain_targets(sizes, budget=1.5, most=2):
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        left = budget * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return {**share, **{s: most * sizes[s] for s in full}}
        full |= over


def test_sources_reach_their_targets(spark):
    texts = {**ODD, 6: "x"} | {i: prose(i, 5 + i % 17) for i in range(10, 900)}
    docs = table(spark, texts)
    rows = mix_sources(docs, cyclic_weights(docs, (5, 2, 1))).collect()
    assert len(rows) == len(texts)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    targets = _plain_targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - targets[s]) <= 25 for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    again = mix_sources(docs.repartition(7), cyclic_weights(docs, (5, 2, 1))).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixes_of_odd_tables(spark):
    for rows in ({}, {1: None, 2: ""}, [(1, "a b"), (1, "a b"), (None, "c")]):
        docs = table(spark, rows)
        found = mix_sources(docs, cyclic_weights(docs, (5, 2, 1))).collect()
        assert len(found) == len(rows)
    with pytest.raises(ValueError):
        mix_sources(docs, cyclic_weights(docs, (1,)), budget=3)
