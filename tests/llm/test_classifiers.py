"""Language, quality and toxicity on held-out made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from hearth.llm.language_id import LanguageModel, codewords, language_ids
from hearth.llm.quality import OrdinalModel, grades
from hearth.llm.toxicity import ExampleIndex, toxicity
from tests.llm.texts import ODD, WORDS, prose, table

TONGUES = {"aa": WORDS, "bb": [w[::-1] + "o" for w in WORDS], "cc": ["x" + w[1:] + "ij" for w in WORDS]}


def test_codewords_differ_in_several_bits():
    for n in range(2, 41):
        code = codewords(n)
        differ = (code[:, None, :] != code[None, :, :]).sum(axis=2)
        assert (differ + np.eye(n) * 99).min() >= (8 if n > 6 else 2 if n > 2 else 1)
        # No column is constant, and none repeats another or its opposite.
        assert (np.abs(code.sum(axis=0)) < n).all() and len({tuple(c * c[0]) for c in code.T}) == code.shape[1]
    assert codewords(1).shape == (1, 0)


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(i, 30, words), lang) for k, (lang, words) in enumerate(TONGUES.items()) for i in range(k, 150, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel.learn(docs.where("doc_id < 100"), id_column="doc_id", text_column="text", lang_column="lang")
    found = {r["doc_id"]: r for r in language_ids(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and not found[i]["ambiguous"] for i, _, lang in rows)
    odd = {r["doc_id"]: r for r in language_ids(table(spark, ODD), model).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {1, 2, 3, 5} and odd[1]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    nothing = LanguageModel.learn(docs.limit(0), id_column="doc_id", text_column="text", lang_column="lang")
    assert {r["lang_pred"] for r in language_ids(docs, nothing).collect()} == {"und"}
    single = LanguageModel.learn(docs.where("lang = 'aa'"), id_column="doc_id", text_column="text", lang_column="lang")
    assert {r["lang_pred"] for r in language_ids(docs, single).collect()} == {"aa"}


@pytest.mark.parametrize("n", [2, 7, 8, 9, 40])
def test_many_languages_are_told_apart(spark, n):
    # Made-up tongues: each writes the same words with endings of its own.
    endings = [a + b for a in "aeiouyx" for b in "bdfghk"][:n]
    texts = [(i, " ".join(w[:4] + endings[i % n] for w in prose(i, 40).split()), endings[i % n]) for i in range(12 * n)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = LanguageModel.learn(docs.where(f"doc_id < {8 * n}"), id_column="doc_id", text_column="text", lang_column="lang")
    found = {r["doc_id"]: r for r in language_ids(docs, model).collect()}
    assert np.isfinite(model.weights).all() and all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in texts)


def test_grades_are_ordered(spark):
    def text(i):
        """Made-up texts: the lower the grade, the more words are doubled or carry signs."""
        words, bad = prose(i, 60).split(), (60, 20, 0)[i % 3]
        return " ".join(f"{w}$$ {w}$$" if k < bad else w for k, w in enumerate(words))

    texts = {i: text(i) for i in range(240)}
    ratings = spark.createDataFrame([(i, i % 3) for i in range(180)] + [(500, None), (None, 1)], "doc_id long, grade int")
    model = OrdinalModel.learn(table(spark, texts), ratings, id_column="doc_id", text_column="text", grade_column="grade")
    assert (np.diff(model.thresholds) > 0).all()
    found = {r["doc_id"]: r for r in grades(table(spark, {**texts, 900: None, 901: " "}), model).collect()}
    assert all(abs(found[i]["expected_grade"] - i % 3) < 0.5 and found[i]["keep"] == (i % 3 > 0) for i in range(180, 240))
    assert found[900]["expected_grade"] is None and not found[901]["keep"]
    none = OrdinalModel.learn(table(spark, texts), ratings.limit(0), id_column="doc_id", text_column="text", grade_column="grade")
    assert none is None and all(r["keep"] for r in grades(table(spark, texts), none).collect())


def test_toxic_texts_are_found_by_their_neighbours(spark):
    insults = ["blorfed", "blorfing", "snarvel"]
    texts = {i: prose(i, 40) + (f" {insults[i % 3]} {insults[i % 2]}!" if i % 8 == 0 else "") for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    index = ExampleIndex.learn(table(spark, texts), labels, id_column="doc_id", text_column="text", label_column="toxic")
    found = {r["doc_id"]: r for r in toxicity(table(spark, {**texts, 900: None, 901: "", 902: "Blorfs"}), index).collect()}
    assert all(found[i]["predicted"] == int(i % 8 == 0) for i in range(400, 600))
    assert all(texts[j] and j % 8 == 0 for j in found[408]["evidence"])
    assert found[900]["score"] == found[901]["score"] < 0.1
    empty = ExampleIndex.learn(table(spark, texts), labels.where("toxic = 0"), id_column="doc_id", text_column="text", label_column="toxic")
    assert {r["predicted"] for r in toxicity(table(spark, texts), empty).collect()} == {0}


def test_copies_of_labelled_texts_without_a_marked_term_are_found(spark):
    texts = {i: prose(i, 40) + (" blorfed snarvel" if i % 8 == 0 else "") for i in range(300)}
    # 301 and 302 are labelled, and no term of theirs is marked; the later texts repeat them, or only some of their words.
    texts |= {301: "quiet zebras drift", 302: prose(302, 40), 401: "Quiet zebras, drift!", 402: texts[5], 403: "quiet zebras", 404: prose(302, 40)}
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)] + [(301, 1), (302, 1)], "doc_id long, toxic int")
    index = ExampleIndex.learn(table(spark, texts), labels, id_column="doc_id", text_column="text", label_column="toxic")
    found = {r["doc_id"]: (r["predicted"], r["evidence"]) for r in toxicity(table(spark, texts), index).collect()}
    assert [found[i] for i in (401, 402, 403, 404)] == [(1, [301]), (0, [5]), (0, []), (1, [302])]


def test_neighbours_equal_a_full_comparison():
    rng = np.random.default_rng(5)
    rows = [{"terms": sorted(rng.choice(40, rng.integers(1, 6), replace=False).tolist()), "label": int(rng.integers(2)), "doc": i} for i in range(900)]
    for r in rows:
        r["counts"] = [1] * len(r["terms"])
    index = ExampleIndex._of(rows, np.arange(40, dtype=np.uint64), np.linspace(1, 3, 40), {0: 1.0, 1: 1.0}, 0.1)
    matrix = np.zeros((len(index.total), 40))
    matrix[index.examples, np.repeat(np.arange(40), np.diff(np.append(index.begins[:, 0], len(index.examples))))] = index.weights
    for _ in range(50):
        term = np.sort(rng.choice(40, 3, replace=False))
        weight = np.array([0.5, 0.5, np.sqrt(0.5)])
        full = matrix[:, term] @ weight
        found, cosine = index.neighbours(term, weight, 15)
        assert np.allclose(cosine, np.sort(full)[::-1][:15]) and np.allclose(full[found], cosine)


def test_short_examples_are_copies_only_if_their_words_are_equal():
    import pyarrow as pa

    from hearth.llm.toxicity import _text_key

    texts = [f"word{i} again" for i in range(300)]
    keys = _text_key(pa.array(texts))
    assert len(set(keys.tolist())) == 300 and (_text_key(pa.array(["other", *texts]))[1:] == keys).all()
