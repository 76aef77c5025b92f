"""Log-probabilities of texts under a bigram model with deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair
occurs, how often the word occurs, and one share for every kind of word.  How much
each is trusted depends on how often the first word was seen, in octaves.  These
weights are learned by expectation-maximisation on held-out counts: every block of
documents is judged by the counts of all others, its own deleted.

No count table exists in one place.  Documents lie in blocks; each block sends every
distinct word and pair once, as a hash with its own count, to the part that owns the
hash, and gets the total back.  The same exchange counts and looks up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.llm.components import stored
from hearth.llm.words import mixed, slices, text_bytes, words_in

# Text per block of documents, and text whose hashes go to one part.
BLOCK_BYTES = 16_000_000
PART_BYTES = 32_000_000
# Deleting a block must leave most of the text, however little there is.
LEAST_BLOCKS = 12
# Weights need the ratios of estimates only, which are kept in steps of this fraction of an octave.
STEPS = 4
ROUNDS = 100

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_END = np.uint64(0x5851F42D4C957F2C)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per token of all texts in a row, each text's words and then its end, and where each text begins."""
    data, bounds = text_bytes(texts)
    words = words_in(_LOWER[data], bounds)
    tokens = np.insert(words.hashes() if len(data) else np.zeros(0, np.uint64), words.offsets[1:], _END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _block_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of a block in order with its own counts, each token's places among them as a word and as
    the end of a pair, and each text's first token.  Words have even hashes and pairs odd ones."""
    text, learns = table["text"].combine_chunks(), table["learns"].to_numpy()
    tokens, begins, base = [], [], 0
    for start, stop in slices(text):
        found, offsets = _tokens(text.slice(start, stop - start))
        tokens.append(found)
        begins.append(offsets[:-1] + base)
        base += len(found)
    tokens, begins = np.concatenate(tokens), np.concatenate(begins)
    # The end of one text is what the next one's first word follows.
    before = np.concatenate([[_END], tokens[:-1]])
    pairs = mixed(before * _PAIR + tokens) | np.uint64(1)
    distinct, index = np.unique(np.concatenate([tokens & ~np.uint64(1), pairs]), return_inverse=True)
    learned = np.repeat(learns, np.diff(np.append(begins, len(tokens)))).astype(np.float64)
    counts = np.bincount(index, np.tile(learned, 2), len(distinct)).astype(np.int64)
    return distinct, counts, index[: len(tokens)], index[len(tokens) :], begins


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, most of them small, in few bytes."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd", asbytes=True), np.uint8)
    return planes.reshape(8, n).T.copy().view("<i8").ravel()


def _octaves(counts: np.ndarray) -> np.ndarray:
    """The bucket of a context seen so many times: 0 for never, then one per octave."""
    return np.frexp(counts.astype(np.float64))[1]


def _steps(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(ratios) * STEPS).astype(np.int64)


def _held_out(words: np.ndarray, pairs: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of held-out tokens and how many there are of each.

    A kind is the context's bucket, the step of count(pair) / (count(context) * count(word)) and
    the step of count(word); -999 stands for a count of none.
    """
    seen, paired = words > 0, pairs > 0
    single, together = np.full(len(words), -999), np.full(len(words), -999)
    single[seen] = _steps(words[seen])
    together[paired] = _steps(pairs[paired] / (context[paired].astype(float) * words[paired]))
    kinds, counts = np.unique(np.stack([_octaves(context), together, single], axis=1), axis=0, return_counts=True)
    return kinds, counts


def mixture_weights(kinds: np.ndarray, counts: np.ndarray, n_tokens: int, n_kinds: int, rounds: int = ROUNDS) -> np.ndarray:
    """Per bucket of contexts the weights of the pair's, the word's and the even estimate.

    Expectation-maximisation: share each held-out token among the estimates as they explain
    it, and make every bucket's shares its new weights.  One token per bucket, shared evenly,
    is added, so no weight is ever zero.
    """
    buckets = 65
    if not n_tokens:
        return np.tile([0.0, 0.0, 1.0], (buckets, 1))
    even = 1.0 / (n_kinds + 1)
    single = np.where(kinds[:, 2] > -999, 2.0 ** (kinds[:, 2] / STEPS) / n_tokens, 0.0)
    pair = np.where(kinds[:, 1] > -999, 2.0 ** ((kinds[:, 1] + kinds[:, 2]) / STEPS), 0.0)
    estimates = np.stack([pair, single, np.full(len(kinds), even)], axis=1)
    weights = np.full((buckets, 3), 1 / 3)
    for _ in range(rounds):
        shares = estimates * weights[kinds[:, 0]]
        shares *= (counts / shares.sum(axis=1))[:, None]
        new = np.stack([np.bincount(kinds[:, 0], s, buckets) for s in shares.T], axis=1) + 1 / 3
        new /= new.sum(axis=1, keepdims=True)
        settled = np.abs(new - weights).max() < 1e-6
        weights = new
        if settled:
            break
    # Nothing follows a context never seen, so its pairs' weight goes to the words.
    weights[0] = [0.0, weights[0, 0] + weights[0, 1], weights[0, 2]]
    return weights


def text_scores(
    documents: DataFrame,
    learns: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``learns`` is true.

    Tokens are the words in lower case (A to Z only) and one end per text, which also
    stands before the first word.  Returns one row per row: id, ``n_tokens``, ``n_known``
    (tokens that occur in the texts learned from), ``train_tokens`` (how many those hold),
    ``base_score``, a sum of add-one word probabilities, and ``score``, the model's.

    Null and empty texts are one end.  Repeated rows are learned from as often as they
    occur.  Without any text to learn from, every token has the same share.
    """
    docs = documents.select(F.col(f"`{id_column}`").alias("doc"), F.coalesce(learns, F.lit(False)).alias("learns"),
                            F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_parts = max(LEAST_BLOCKS, math.ceil(size / block_bytes)), max(LEAST_BLOCKS, math.ceil(size / part_bytes))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(n_blocks)))

    def cuts(distinct: np.ndarray) -> np.ndarray:
        """Parts are equal ranges of hashes; hashes come in order."""
        owner = ((distinct >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
        return np.searchsorted(owner, np.arange(n_parts + 1))

    def ask(key, table):
        distinct, counts, *_ = _block_tokens(table)
        at = cuts(distinct)
        parts = [i for i in range(n_parts) if at[i] < at[i + 1]]
        return pa.table({
            "part": pa.array(parts, pa.int64()), "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "hashes": pa.array([distinct[at[i] : at[i + 1]].tobytes() for i in parts], pa.binary()),
            "counts": pa.array([_packed(counts[at[i] : at[i + 1]]) for i in parts], pa.binary())})

    def answer(table):
        asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
        counts = np.concatenate([_unpacked(x.as_py(), len(h)) for x, h in zip(table["counts"], asked, strict=True)])
        _, index = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(index, counts).astype(np.int64)[index]
        ends = np.cumsum([len(h) for h in asked])[:-1]
        return pa.table({"block": table["block"], "part": table["part"],
                         "totals": pa.array([_packed(x) for x in np.split(totals, ends)], pa.binary())})

    def look_up(_, texts, answers):
        distinct, own, words, pairs, begins = _block_tokens(texts)
        at, totals = cuts(distinct), np.zeros(len(distinct), np.int64)
        for part, data in zip(answers["part"].to_pylist(), answers["totals"], strict=True):
            totals[at[part] : at[part + 1]] = _unpacked(data.as_py(), at[part + 1] - at[part])
        ends = np.append(begins[1:], len(words))
        # Held-out counts: what all other blocks say of the tokens that this one would teach.  Before a token
        # stands the one before it in the block, as texts begin after an end.
        others, teaches = totals - own, np.repeat(texts["learns"].to_numpy(), ends - begins)
        kinds, counts = _held_out(others[words][teaches], others[pairs][teaches], np.roll(others[words], 1)[teaches])
        cells = pa.StructArray.from_arrays([*[pa.array(k, pa.int32()) for k in kinds.T], pa.array(counts)], ["bucket", "pair", "word", "n"])
        known, both = totals[words], totals[np.stack([words, pairs])]
        return pa.table({
            "doc": texts["doc"], "n_tokens": pa.array(ends - begins), "n_known": np.add.reduceat((known > 0).astype(np.int64), begins),
            "learned": pa.array(np.where(texts["learns"].to_numpy(), ends - begins, 0)),
            # Every token of a kind adds its share of one, so the sum over all texts is the number of kinds.
            "kinds": np.add.reduceat(np.where(teaches, 1 / np.maximum(known, 1), 0.0), begins),
            "found": pa.array([_packed(both[:, a:b].ravel()) for a, b in zip(begins, ends, strict=True)], pa.binary()),
            "cells": pa.ListArray.from_arrays(pa.array([0] + [len(cells)] * len(texts), pa.int32()), cells)})

    id_type = docs.schema["doc"].dataType
    looked_up = StructType().add("doc", id_type)
    for field in StructType.fromDDL("n_tokens long, n_known long, learned long, kinds double, found binary, "
                                    "cells array<struct<bucket:int,pair:int,word:int,n:long>>"):
        looked_up.add(field)
    asked = blocks.groupBy("block").applyInArrow(ask, "part long, block long, hashes binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(answer, "block long, part long, totals binary")
    counted = stored(blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(look_up, looked_up))

    sums = counted.agg(F.sum("learned"), F.sum("kinds")).first()
    n_tokens, n_kinds = sums[0] or 0, round(sums[1] or 0)
    # As many rows as there are buckets and steps, whatever the number of documents.
    cells = counted.select(F.inline("cells")).groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    table = np.array([tuple(r) for r in cells], np.int64).reshape(-1, 4)
    weights = mixture_weights(table[:, :3], table[:, 3], n_tokens, n_kinds)

    def score(batches):
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            base, mixed_scores = np.zeros(len(sizes)), np.zeros(len(sizes))
            for i, (n, found) in enumerate(zip(sizes, batch.column("found"), strict=True)):
                word, pair = _unpacked(found.as_py(), 2 * n).reshape(2, n)
                # An end stands before the first word, and every text's last token is one.
                context = np.roll(word, 1)
                w = weights[_octaves(context)]
                base[i] = np.log10((word + 1) / (n_tokens + n_kinds + 1)).sum()
                mixed_scores[i] = np.log10(w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(n_tokens, 1) + w[:, 2] / (n_kinds + 1)).sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("n_tokens"), batch.column("n_known"), pa.array(np.full(len(sizes), n_tokens, np.int64)),
                 pa.array(base), pa.array(mixed_scores)], ["doc", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = StructType().add("doc", id_type)
    for field in StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double"):
        scored.add(field)
    return counted.select("doc", "n_tokens", "n_known", "found").mapInArrow(score, scored).withColumnRenamed("doc", id_column)

