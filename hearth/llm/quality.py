"""Grade texts with an ordinal regression on hashed features.

One weight vector is shared by all grades; ordered thresholds cut its scale into
the grades (cumulative logits).  That gives every text a probability per grade, so
an expected grade to rank by and a tail probability to select by.

Features are hashed shares, so length matters little: words, letter pairs inside
words, and the shape of neighbouring words, such as a repeat of the word before or
a word with signs attached.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.words import mixed, slices, split_words

# Rated texts to learn from: at most about so many of each grade, chosen by a hash of their id.
EXAMPLES_PER_GRADE = 2000
BITS = 10
KEEP_FROM = 0.5

_KIND = np.full(256, 3, np.uint64)
_KIND[0x30:0x3A] = 2
_KIND[0x41:0x5B] = 1
_KIND[0x61:0x7B] = 0
_KIND[0x80:] = 0


def features(texts: pa.Array) -> np.ndarray:
    """One row of hashed features per text, each group of them of length one; zeros for a text without words."""
    words = split_words(texts)
    width, rows = 1 << BITS, len(texts)
    if not len(words.starts):
        return np.zeros((rows, 2 * width), np.float32)
    hashes, owner = words.hashes(), words.owners()
    kinds = _KIND[words.data]
    totals = [np.concatenate([[0], np.cumsum(kinds == kind)]) for kind in (1, 2, 3)]
    capitals, digits, signs = (x[words.ends] - x[words.starts] for x in totals)
    length = words.ends - words.starts
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    # What a word looks like: capitals, digits, signs, length, and whether it repeats the one before.
    shape = (np.minimum(capitals, 2) + 3 * np.minimum(digits, 1) + 6 * np.minimum(signs, 4)
             + 30 * np.minimum(length, 7) + 240 * (length > 20) + 480 * repeats).astype(np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), shape[:-1]])
    before[words.offsets[:-1][words.offsets[:-1] < len(shape)]] = 997
    shift = np.uint64(64 - BITS)
    groups = []
    for found in (mixed(shape), mixed(shape * np.uint64(1009) + before), hashes):
        groups.append(np.bincount(owner * width + (found >> shift).astype(np.int64), minlength=rows * width).reshape(rows, width))
    groups = [np.sqrt(x / np.maximum(x.sum(axis=1, keepdims=True), 1)) for x in (groups[0] + groups[1], groups[2])]
    return np.hstack(groups).astype(np.float32)


@dataclass
class OrdinalModel:
    """Grades in order, shared weights and one threshold between each grade and the next."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, importance: np.ndarray, *, rounds: int = 250, ridge: float = 1e-4) -> OrdinalModel:
        """Maximise the likelihood of cumulative logits by gradient steps; ``importance`` weighs examples."""
        grades, place = np.unique(y, return_inverse=True)
        cuts = len(grades) - 1
        weights = np.zeros(x.shape[1])
        share = np.array([importance[place > i].sum() for i in range(cuts)]) / max(importance.sum(), 1e-12)
        # The first threshold, then the logarithms of the steps up to the next ones, keep them in order.
        start = -np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1))
        free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
        above = (place[:, None] > np.arange(cuts)[None, :]).astype(float)
        importance = importance / max(importance.sum(), 1e-12)
        state = [np.zeros_like(v) for v in (weights, weights, free, free)]
        for step in range(1, rounds + 1 if cuts else 1):
            steps = np.exp(free[1:])
            thresholds = free[0] + np.concatenate([[0.0], np.cumsum(steps)])
            error = (1 / (1 + np.exp(np.clip(thresholds - (x @ weights.astype(x.dtype))[:, None], -50, 50))) - above) * importance[:, None]
            by_cut = -error.sum(axis=0)
            later = np.cumsum(by_cut[::-1])[::-1]
            slopes = x.T @ error.sum(axis=1).astype(x.dtype) + ridge * weights, np.concatenate([later[:1], later[1:] * steps])
            for i, (value, slope) in enumerate(zip((weights, free), slopes, strict=True)):
                state[2 * i] = 0.9 * state[2 * i] + 0.1 * slope
                state[2 * i + 1] = 0.999 * state[2 * i + 1] + 0.001 * slope**2
                value -= 0.2 * (state[2 * i] / (1 - 0.9**step)) / (np.sqrt(state[2 * i + 1] / (1 - 0.999**step)) + 1e-8)
        return cls(grades, weights, free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))]) if cuts else np.zeros(0))

    def tails(self, x: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - (x @ self.weights.astype(x.dtype))[:, None], -50, 50)))

    @classmethod
    def learn(cls, documents: DataFrame, ratings: DataFrame, *, id_column: str, text_column: str, grade_column: str,
              per_grade: int = EXAMPLES_PER_GRADE) -> OrdinalModel | None:
        """Fit on ``ratings``, one row per document with a whole-number grade; None if there are none.

        About ``per_grade`` documents of each grade are read and weighed back to their share.
        """
        rated = ratings.select(F.col(id_column).alias("doc"), F.col(grade_column).cast("int").alias("grade")).where("doc IS NOT NULL AND grade IS NOT NULL")
        sizes = {r["grade"]: r["count"] for r in rated.groupBy("grade").count().collect()}
        if not sizes:
            return None
        rates = F.create_map(*[F.lit(x) for grade, n in sizes.items() for x in (grade, min(1.0, per_grade / n))])
        draw = F.pmod(F.xxhash64(F.col("doc").cast("string"), F.lit(6)), F.lit(1_000_000)) / 1e6
        # Bounded by per_grade, so the sample reaches every task whole.
        sample = rated.withColumn("rate", rates[F.col("grade")]).where(draw < F.col("rate")).dropDuplicates(["doc"])

        def read(batches):
            for batch in batches:
                for start, stop in slices(batch.column(0), 1 << 18):
                    x = features(batch.column(0).slice(start, stop - start)).astype(np.float16)
                    yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary()), batch.column(1).slice(start, stop - start),
                                                      batch.column(2).slice(start, stop - start)], ["x", "grade", "rate"])

        docs = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
        rows = docs.join(F.broadcast(sample), "doc").select("text", "grade", "rate").mapInArrow(read, "x binary, grade int, rate double").collect()
        if not rows:
            return None
        x = np.frombuffer(b"".join(r["x"] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
        return cls.fit(x, np.array([r["grade"] for r in rows]), np.array([1 / r["rate"] for r in rows]))


def grades(
    documents: DataFrame,
    model: OrdinalModel | None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_from: float = KEEP_FROM,
) -> DataFrame:
    """Expected grade of every whole text, and whether to select it.

    Returns one row per row of ``documents``: its id, ``expected_grade``,
    ``tail_probability`` (of any grade above the lowest) and ``keep`` (that
    probability is ``keep_from`` or more).  Texts without words, null included,
    have no features, so no grade: null, null and false.  Without a model all
    texts with words are kept, ungraded.  Only the text is looked at.
    """
    docs = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def grade(batches):
        for batch in batches:
            for start, stop in slices(batch.column(1), 1 << 18):
                x = features(batch.column(1).slice(start, stop - start))
                empty = ~x.any(axis=1)
                if model is None:
                    expected, tail, keep = np.zeros(len(x)), np.zeros(len(x)), ~empty
                else:
                    tails = model.tails(x)
                    expected = model.grades[0] + tails @ np.diff(model.grades)
                    tail = tails[:, 0] if tails.shape[1] else np.ones(len(x))
                    keep = ~empty & (tail >= keep_from)
                blank = empty | (model is None)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(expected, mask=blank),
                                                  pa.array(tail, mask=blank), pa.array(keep)], ["doc", "expected_grade", "tail_probability", "keep"])

    return docs.mapInArrow(grade, f"doc {kind}, expected_grade double, tail_probability double, keep boolean").withColumnRenamed("doc", id_column)
