"""The dataset manifest against a plain computation of the same trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hearth.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest
from hearth.llm.queries import dataset_manifest
from tests.llm.texts import DOCS, ODD, table


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves, fanout):
    """The root, and each leaf's siblings level by level."""
    proofs, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for i in members:
                    proofs[i] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(_h(*[d for d, _ in run]), [i for _, m in run for i in m]) for run in runs]
    return nodes[0][0], proofs


def _manifest(rows, columns, fanout):
    """(id, leaf, subroot, root, digest of the proof) of dictionaries with ``doc_id`` and ``source``."""
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r["doc_id"] is not None, r["doc_id"] or 0, _leaf(*[r[c] for c in columns])) for r in rows if r["source"] == source)
        trees.append((own, *_tree([leaf for *_, leaf in own], fanout)))
    root, above = _tree([subroot for _, subroot, _ in trees], fanout)
    return [((i if known else None), leaf, subroot, root, _h(*proof, *rest))
                  for (own, subroot, proofs), rest in zip(trees, above, strict=True)
                  for (known, i, leaf), proof in zip(own, proofs, strict=True)]


def _key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize(("fanout", "docs"), [(3, 40), (16, 300)])
def test_manifest_matches_a_plain_computation(spark, fanout, docs):
    rows = [(i, t, "en", "odd", "x", 1) for i, t in ODD.items()]
    rows += [(1000 + i, f"Text {i}", None, ["big", "big", "é", None, f"s{i}"][i % 5], "x", i) for i in range(docs)]
    rows += [(5, "again", "en", "odd", "x", 1), (5, "again", "en", "odd", "x", 1), (7000, "", None, "", None, None), (None, "no id", None, "big", None, 1)]
    found = merkle_manifest(spark.createDataFrame(rows, DOCS).repartition(7), ["doc_id", "source", "row", "text"], fanout=fanout)
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).withColumn("digest", proof_digest(F.col("proof"))).collect()
    named = [dict(zip(["doc_id", "text", "lang", "source", "class_id", "row"], r, strict=True)) for r in rows]
    expected = _manifest(named, ["doc_id", "source", "row", "text"], fanout)
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["digest"]) for r in found), key=_key) == sorted(expected, key=_key)
    assert all(r["folded"] == r["root"] for r in found)


def test_single_rows_empty_tables_and_clashing_names(spark):
    (only,) = merkle_manifest(table(spark, {3: "one"}), ["doc_id", "text"], carry=["class_id"]).collect()
    assert only["leaf"] == only["subroot"] == only["root"] == _leaf(3, "one") and only["proof"] == [] and only["carried"]["class_id"] == "x"
    assert merkle_manifest(table(spark, {}), ["doc_id", "text"]).count() == 0
    clashing = table(spark, {i: f"t{i}" for i in range(20)}).selectExpr("*", *[f"1 AS {c}" for c in ("tree", "at", "size", "digest", "load", "proof", "root")])
    assert merkle_manifest(clashing, ["text", "tree", "root"]).count() == 20


def test_query_finds_altered_documents(spark, scratch):
    rows = [(i, None if i % 9 == 0 else f"Text {i}" if i % 2 else f"text {i}", "en", f"s{i % 3}", 7) for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    found = dataset_manifest(spark, scratch)
    assert found.dtypes == [("doc_id", "bigint"), *[(c, "string") for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")], ("verified", "boolean")]
    import zlib

    wrong = {i for i, text, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0 and text and text[0] == "T"}
    assert wrong and {r["doc_id"] for r in found.collect() if not r["verified"]} == wrong
    assert found.count() == 120
