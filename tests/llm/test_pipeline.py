"""The whole corpus pipeline on a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import ODD, WORDS, prose


def _documents(spark, folder, texts, columns="doc_id long, text string, lang string, source string, n_chars long, row int, key string, taken int"):
    rows = [(i, t, None if (i or 0) % 9 == 0 else "en", f"s{(i or 0) % 4}", len(t or ""), 1, "k", 5) for i, t in texts]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    return {i: t for i, t in texts}


def test_every_stage_takes_effect(spark, scratch):
    item, passage = prose(900, 30), prose(901, 60)
    texts = [*ODD.items(), *((i, prose(i, 80)) for i in range(20, 80))]
    texts += [(100, prose(20, 80)), (101, prose(21, 80).replace("river", "brook", 1)), (102, f"{prose(500, 30)} {item} {prose(501, 30)}")]
    texts += [(110 + i, f"{prose(600 + i, 50)}\n{passage}") for i in range(3)] + [(None, prose(700, 40))]
    _documents(spark, scratch, texts)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "source mix":
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        ids.append({r["doc_id"]: r["text"] for r in docs.collect()})
    language, single, cut, clean, mixed = ids
    assert not {1, 2, 3, 5} & set(language) and {4, 6, 7, 20, None} <= set(language)
    assert set(language) - set(single) == {100, 101}
    assert passage in cut[110] and passage not in cut[111] and cut[111] == prose(601, 50)
    assert set(cut) - set(clean) == {102}
    assert set(mixed) <= set(clean) and docs.agg(F.min("taken")).first()[0] > 0
    sizes = {r["doc_id"]: r["taken"] / len(r["text"].split()) for r in docs.collect()}
    assert set(sizes.values()) <= {1.0, 2.0}


def test_texts_too_short_to_tell_their_language_stay(spark):
    tongues = {"aa": WORDS, "bb": [w[::-1] + "o" for w in WORDS], "cc": ["x" + w[1:] + "ij" for w in WORDS]}
    rows = [(i, prose(i, 30, words), lang, "s") for k, (lang, words) in enumerate(tongues.items()) for i in range(k, 60, 3)]
    rows += [(100, "A.", "aa", "s"), (101, "Re.", None, "s"), (102, "12.", "aa", "s"), (103, prose(103, 30), None, "s")]
    # A language that no document is labelled with: long texts of it go unless chance favours a known one, a word of it cannot tell.
    strange = ["".join(chr(0x3B1 + (ord(c) * 7 + k) % 25) for k, c in enumerate(w)) for w in WORDS]
    rows += [(104 + i, prose(104 + i, 80, strange), None, "s") for i in range(5)] + [(110, strange[0], None, "s")]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    found = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert {i: lang for i, lang in found.items() if 100 <= i < 104} == {100: "aa", 101: None, 103: "aa"}
    assert set(range(60)) <= set(found) and 110 in found and len(set(range(104, 109)) & set(found)) <= 1


def test_empty_and_unlabelled_corpora(spark, scratch):
    spark.createDataFrame([(1, "an item of some length")], "item_id long, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    _documents(spark, f"{scratch}/none", [(9, prose(1, 20)), (18, "... 12"), (27, prose(2, 20))])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{scratch}/none").collect()} <= {9, 27}
    empty = spark.read.parquet(f"{scratch}/none/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, f"{scratch}/none").count() == 0
