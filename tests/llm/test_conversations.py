"""The tree of shared beginnings against a plain one of rebuilt conversations.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from hearth.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string"


def _brute_force(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members = defaultdict(list)
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 6
        rebuilt = tuple(turns.get(conv - conv % 100, [])[:h] + own[h:])
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append((conv, depth == len(rebuilt)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c, last in of if last))
        found.append((
            min(of)[0], len(node), min(members[node[:-1]])[0] if node else None, len(of), len(children[node]),
            sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: (r[0], r[1]))


def _found(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/conversations.parquet")
    df = shared_beginnings(spark, folder)
    assert df.dtypes == [(c, "bigint") for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")] + [
        ("ends_sha256", "string")]
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))


def _conversations():
    rng, rows = random.Random(4), []
    for conv in [*range(0, 60), *range(105, 140), *range(200, 230)]:
        # Few different turns, so that many conversations share a beginning by chance.
        rows += [(conv, t if rng.random() < 0.95 else None, rng.choice(["user", None]), rng.choice(["hé", "no", "", None, "well then"]))
                 for t in range(rng.choice([1, 2, 3, 7, 9]))]
    return [*rows, *rows[:9], (None, 1, "user", "lost"), *[(777, t, "user", f"turn {t % 3}") for t in range(40)]]


def test_tree_matches_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr("hearth.llm.positions.SLICE_ROWS", 5)
    monkeypatch.setattr("hearth.llm.conversation_trie.IDS_PER_TEXT", 3)
    rows = _conversations()
    assert _found(spark, rows, scratch) == _brute_force(rows)


def test_clashing_fingerprints_are_taken_anew(spark, scratch, monkeypatch):
    from hearth.llm import conversation_trie as tries

    plain, seeds = tries._members, []

    def weak(turns, plans, seed):
        seeds.append(seed)
        members = plain(turns, plans, seed)
        return members.selectExpr("conv", "depth", "print % 2 AS print", "parent % 2 AS parent", "ref", "chars", "ends") if seed == 1 else members

    monkeypatch.setattr(tries, "_members", weak)
    rows = [(c, t, "user", f"{c} says {t}") for c in range(5) for t in range(3)]
    assert _found(spark, rows, scratch) == _brute_force(rows) and seeds == [1, 2]


@pytest.mark.parametrize("rows", [[], [(5, None, None, None)]])
def test_trees_of_next_to_nothing(spark, scratch, rows):
    assert _found(spark, rows, scratch) == _brute_force(rows)
