"""The bigram model against plain counts, and on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm.ngram_model import mixture_weights, text_scores
from hearth.llm.queries import text_probabilities
from tests.llm.texts import ODD, WORDS, table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), " "]


def _chain(seed, n):
    """Made-up text in which every word strongly hints at the next."""
    rng, at, out = random.Random(seed), seed % len(WORDS), []
    for _ in range(n):
        at = (at * 5 + 1) % len(WORDS) if rng.random() < 0.8 else rng.randrange(len(WORDS))
        out.append(WORDS[at].title() if rng.random() < 0.1 else WORDS[at])
    return " ".join(out)


def _texts():
    return {**ODD, 6: "long É é " * 3000} | {100 + i: _chain(i, 10 + i) for i in range(150)} | {400: _chain(3, 13), 401: "never seen before"}


@pytest.mark.parametrize("small", [False, True])
def test_counts_match_plain_ones(spark, small):
    texts = _texts()
    sizes = {"block_bytes": 700, "part_bytes": 2000} if small else {}
    found = {r["doc_id"]: r for r in text_scores(table(spark, texts), F.col("doc_id") % 7 != 2, **sizes).collect()}
    counts = Counter(t for i, text in texts.items() if i % 7 != 2 for t in _tokens(text))
    total = sum(counts.values())
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        tokens, row = _tokens(text), found[i]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-12) and -math.inf < row["score"] < 0


def test_unseen_texts_are_likelier_than_by_words_alone(spark, scratch):
    rows = [(i, _chain(i, 60)) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    df = text_probabilities(spark, scratch)
    assert df.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), *[(c, "bigint") for c in ("n_tokens", "n_known", "train_tokens")],
                         ("base_score", "double"), ("score", "double")]
    unseen = [r for r in df.collect() if r["held_out"]]
    assert {r["doc_id"] for r in unseen} == {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    # A word is worth log10(28) or more by itself; after its predecessor about half of that.
    assert all(r["score"] > 0.8 * r["base_score"] for r in unseen)


def test_scores_match_plain_estimates_under_given_weights(spark, monkeypatch):
    shares = [0.5, 0.3, 0.2]
    monkeypatch.setattr("hearth.llm.ngram_model.mixture_weights", lambda *_: np.tile(shares, (65, 1)))
    texts = _texts()
    words, pairs = Counter(), Counter()
    for i, text in texts.items():
        if i % 7 != 2:
            tokens = _tokens(text)
            words.update(tokens)
            pairs.update(zip([" ", *tokens], tokens))
    total = sum(words.values())
    for row in text_scores(table(spark, texts), F.col("doc_id") % 7 != 2, block_bytes=3000).collect():
        tokens = _tokens(texts[row["doc_id"]])
        expected = sum(math.log10(shares[0] * pairs[u, w] / max(words[u], 1) + shares[1] * words[w] / total + shares[2] / (len(words) + 1))
                       for u, w in zip([" ", *tokens], tokens))
        assert math.isclose(row["score"], expected, rel_tol=1e-9)


def test_weights_follow_what_explains_held_out_tokens():
    # Bucket 1: the pair explains its tokens well; bucket 2: pairs are never found.
    kinds = np.array([[5, -4 * 4, 4 * 4], [3, -999, 10 * 4], [3, -999, -999]])
    weights = mixture_weights(kinds, np.array([1000, 900, 100]), n_tokens=10**6, n_kinds=10**4)
    assert weights[5, 0] > 0.95 and weights[3, 1] > 0.8 and (weights[1:] > 0).all()
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0


def test_nothing_to_learn_from(spark):
    assert text_scores(table(spark, {}), F.lit(True)).count() == 0
    rows = text_scores(table(spark, [(1, "a b"), (None, None), (1, "a b")]), F.lit(None).cast("boolean")).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in rows) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
