"""Tell the language of a text with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit weighs the text's
byte n-grams for and against the languages whose codeword has that bit set.  The
language whose codeword loses least against the bits' margins wins; a close
second marks the text as ambiguous.  A text wrong in one bit is still decoded
right, as codewords differ in several.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.words import folded, slices

GRAM = 4
BUCKET_BITS = 15
# Labelled texts to learn from, about so many per language, chosen by a hash of their id.
EXAMPLES_PER_LANGUAGE = 3000
AMBIGUOUS_BELOW = 0.6
# Standard errors by which a text must fall short of a language's own n-grams to be unlike it.
UNLIKE_BEYOND = 3
UNKNOWN = "und"


def codewords(n: int, most_bits: int = 31) -> np.ndarray:
    """A row of -1 and 1 per class.  Every column splits the classes, and differently from all others.

    Few classes get all columns there are.  For many, columns that split them in halves are
    drawn with a seed, and of several draws the one whose closest rows are farthest apart is taken.
    """
    if n < 2:
        return np.ones((n, 0))
    if 2 ** (n - 1) - 1 <= most_bits:
        columns = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(columns, float).T
    rng, halves = np.random.default_rng(5), np.where(np.arange(n) < n // 2, -1.0, 1.0)

    def draw() -> np.ndarray:
        columns: set[tuple[float, ...]] = set()
        while len(columns) < most_bits:
            column = rng.permutation(halves)
            columns.add(tuple(column * column[0]))
        return np.array(sorted(columns)).T

    def closest(code: np.ndarray) -> float:
        return -(code @ code.T - np.diag(np.full(n, np.inf))).max()

    return max((draw() for _ in range(200)), key=closest)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text in order, and where each text's begin."""
    data, bounds, _ = folded(texts)
    data = np.where((data >= 0x30) & (data <= 0x39), np.uint8(0x20), data)
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    codes = np.ndarray(len(data) - GRAM + 1, "<u4", data.tobytes(), 0, (1,)) * np.uint32(0x9E3779B1)
    inside = np.ones(len(data), bool)
    for back in range(1, GRAM):
        ends = bounds[1:] - back
        inside[ends[ends >= bounds[:-1]]] = False
    at = np.flatnonzero(inside[: len(codes)])
    return (codes[at] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), np.searchsorted(at, bounds)


def _count(batches):
    """N-gram counts per language, one row per language and batch."""
    for batch in batches:
        langs, texts = batch.column(0).dictionary_encode(), batch.column(1)
        names = langs.dictionary.to_pylist()
        counts = np.zeros((len(names), 1 << BUCKET_BITS), np.int64)
        for start, stop in slices(texts):
            buckets, offsets = _buckets(texts.slice(start, stop - start))
            lang = np.repeat(langs.indices.to_numpy()[start:stop].astype(np.int64), np.diff(offsets))
            counts += np.bincount((lang << BUCKET_BITS) + buckets, minlength=counts.size).reshape(counts.shape)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([x.tobytes() for x in counts], pa.binary())], ["lang", "counts"])


def _total(key, table):
    counts = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
    return pa.table({"lang": [key[0].as_py()], "counts": pa.array([counts.tobytes()], pa.binary())})


@dataclass
class LanguageModel:
    """Learned languages, their codewords, and a weight per n-gram bucket and bit.

    ``usual`` and ``spread`` are the mean and deviation, over a language's own n-grams, of how
    much an n-gram speaks for its codeword.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, *, id_column: str, text_column: str, lang_column: str,
              per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
        """Learn from whole texts with a language; about ``per_language`` texts of each are read."""
        rows = examples.select(
            F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"),
            F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit(3)), F.lit(1_000_000)).alias("draw"),
        ).where("lang IS NOT NULL AND text IS NOT NULL")
        sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
        if not sizes:
            return cls([], np.ones((0, 0)), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), np.zeros(0))
        shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1e6 * per_language / n)])
        counted = (rows.where(F.col("draw") < shares[F.col("lang")]).select("lang", "text")
                   .mapInArrow(_count, "lang string, counts binary").groupBy("lang").applyInArrow(_total, "lang string, counts binary").collect())
        counted = sorted((r["lang"], np.frombuffer(r["counts"], np.int64)) for r in counted)
        languages = [lang for lang, _ in counted]
        shares = np.array([(x + 0.5) / (x.sum() + 0.5 * len(x)) for _, x in counted])
        code = codewords(len(languages))
        weights = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in code.T]
        weights = np.array(weights, np.float32).reshape(len(weights), 1 << BUCKET_BITS).T.copy()
        speaks = code @ weights.T
        usual = (shares * speaks).sum(axis=1)
        return cls(languages, code, weights, usual, np.sqrt((shares * (speaks - usual[:, None]) ** 2).sum(axis=1)))

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language of each text, its share of belief, and whether the text is unlike every language.

        Texts without a letter have -1, 0 and false.  A text is unlike a language if its n-grams speak for it
        less than the language's own do, by more than chance explains; that takes a text of some length.
        """
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), bool)
        buckets, offsets = _buckets(texts)
        counts = np.diff(offsets)
        sums = np.zeros((len(texts), self.code.shape[1]))
        full = np.flatnonzero(counts)
        if len(full) and sums.shape[1]:
            sums[full] = np.add.reduceat(self.weights[buckets], offsets[:-1][full], axis=0, dtype=np.float64)
        # The mean margin of an n-gram tells how clear the language is; more n-grams make it surer.
        margins = sums / np.maximum(counts, 1)[:, None] * np.minimum(20, np.sqrt(counts + 1))[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :])
        importance = np.abs(margins) / np.maximum(np.abs(margins).sum(axis=1, keepdims=True), 1e-12)
        distance = (loss * importance[:, None, :]).sum(axis=2)
        belief = np.exp(distance.min(axis=1, keepdims=True) - distance)
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        # Neighbouring n-grams overlap, so only every GRAM-th one tells something of its own.
        some = np.maximum(counts, 1)[:, None]
        unlike = (self.usual - sums @ self.code.T / some > UNLIKE_BEYOND * self.spread / np.sqrt(some / GRAM)).all(axis=1)
        letters = np.array([x is not None and any(c.isalpha() for c in x) for x in texts.to_pylist()], bool)
        return np.where(letters, best, -1), np.where(letters, belief.max(axis=1), 0.0), letters & unlike & (counts > 0)


def language_ids(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ambiguous_below: float = AMBIGUOUS_BELOW,
) -> DataFrame:
    """The language of every whole text.

    Returns one row per row of ``documents``: its id, ``lang_pred``, ``score``
    (0 to 1), ``ambiguous`` (a score below ``ambiguous_below``) and ``unlike``
    (there is evidence against every language, as short texts hardly give).  Null texts
    and texts without a letter are ``und`` with score 0, and so is every text if
    no language was learned.  Only the text is looked at; repeated rows get
    equal results, and other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))

    def tell(batches):
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                best, score, unlike = model.decode(batch.column(1).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array(names[best], pa.string()), pa.array(score),
                    pa.array(score < ambiguous_below), pa.array(unlike),
                ], ["doc", "lang_pred", "score", "ambiguous", "unlike"])

    kind = docs.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, lang_pred string, score double, ambiguous boolean, unlike boolean"
    return docs.mapInArrow(tell, schema).withColumnRenamed("doc", id_column)
