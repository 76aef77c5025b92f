"""Score texts by their nearest labelled examples under TF-IDF cosine.

Terms are folded words and their first four to eight bytes, so that inflected forms
of a word still meet.  Of these, the terms that mark labelled examples make up
the vocabulary, as the many terms that say nothing of the label would drown them:
documents that share none of them have cosine 0 with every marked example.  Such
documents are still compared as a whole: one with the same words as a labelled
example has cosine 1 with it over any vocabulary.  Marked examples lie in an inverted index cut into blocks.  The largest
weight a term has in a block bounds what any example in it can score, so whole
blocks are passed over once the nearest neighbours found are better; the
neighbours are exactly those a full comparison gives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import kept
from hearth.llm.words import Words, folded, mixed, phrases, slices, words_in

# Labelled documents to learn from: at most about so many of each label, chosen by a hash of their id.
EXAMPLES_PER_LABEL = 15_000
VOCABULARY = 4000
# A term needs this log-likelihood ratio against chance, this many examples with the label, and more with
# the label than without.
EVIDENCE = 16.0
LEAST_EXAMPLES = 3
NEIGHBOURS = 15
# Weight of the share of labels among examples without any term, as if it were a neighbour's vote.
PRIOR_WEIGHT = 0.5
BLOCK = 64
_PREFIXES = (4, 5, 6, 7, 8)
_SLOT_BITS = 20


def _slot(values: np.ndarray) -> np.ndarray:
    return values >> np.uint64(64 - _SLOT_BITS)


def terms(texts: pa.Array, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct term hashes of each text in order, how often each occurs, and where each text's begin.

    With ``slots``, a flag per leading bits of a hash, terms of other slots are left out early.
    """
    data, bounds, _ = folded(texts)
    words = words_in(data, bounds)
    owner, found = words.owners(), [words.hashes()]
    owners = [owner]
    for n in _PREFIXES:
        longer = np.flatnonzero(words.ends - words.starts > n)
        words_n = words_in(data, bounds)
        words_n.starts, words_n.ends = words.starts[longer], words.starts[longer] + n
        found.append(mixed(words_n.hashes() + np.uint64(n)))
        owners.append(owner[longer])
    values, owner = np.concatenate(found), np.concatenate(owners)
    if slots is not None:
        wanted = np.flatnonzero(slots[_slot(values)])
        values, owner = values[wanted], owner[wanted]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return values[at], np.diff(np.append(at, len(values))), np.searchsorted(owner[at], np.arange(len(texts) + 1))


def _text_key(texts: pa.Array) -> np.ndarray:
    """The least hash over a text's five-word phrases, which near copies mostly share; of a shorter text, its words' hash."""
    data, bounds, _ = folded(texts)
    words = words_in(data, bounds)
    found, at = phrases(words.hashes(), words.offsets, 5)
    owner = np.searchsorted(words.offsets, at, side="right") - 1
    keys = mixed(_bags(words))
    full, first = np.unique(owner, return_index=True)
    if len(full):
        keys[full] = np.minimum.reduceat(found, first)
    return keys


def _word_bags(texts: pa.Array) -> np.ndarray:
    """A hash of each text's folded words and how often each occurs, whatever their order; 0 without words."""
    data, bounds, _ = folded(texts)
    return _bags(words_in(data, bounds)).view(np.int64)


def _bags(words: Words) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words.hashes()), dtype=np.uint64)])
    return sums[words.offsets[1:]] - sums[words.offsets[:-1]]


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over the vocabulary, in blocks of ``BLOCK``.

    Postings are in order of term, then example; those of term ``t`` in block ``b``
    are ``begins[t, b]:begins[t, b + 1]``, and ``most[t, b]`` is their largest weight.
    Examples with equal vectors are one entry with summed labels.  ``copies`` has the
    summed labels and an id for the words of every example, those without a term of
    the vocabulary included.
    """

    vocabulary: np.ndarray
    rarity: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    begins: np.ndarray
    most: np.ndarray
    positive: np.ndarray
    total: np.ndarray
    doc_ids: list
    prior: float
    copies: dict[int, list] = field(default_factory=dict)

    def _cosines(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples of some blocks that share a term with a unit vector, and their cosines."""
        begins = self.begins[term[:, None], blocks[None, :]].ravel()
        counts = self.begins[term[:, None], blocks[None, :] + 1].ravel() - begins
        posting = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        dots = np.bincount(self.examples[posting], self.weights[posting] * np.repeat(np.repeat(weight, len(blocks)), counts))
        found = np.flatnonzero(dots)
        return found, dots[found]

    def neighbours(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine with a unit vector, ties to the earlier example."""
        bound = weight @ self.most[term]
        order = np.argsort(-bound, kind="stable")
        first = order[: max(4, k // BLOCK + 1)]
        found, cosines = self._cosines(term, weight, first)
        least = np.partition(cosines, -k)[-k] if len(found) >= k else 0.0
        rest = order[len(first) :]
        rest = rest[(bound[rest] > 0) & (bound[rest] >= least - 1e-9)]
        if len(rest):
            more, others = self._cosines(term, weight, rest)
            found, cosines = np.concatenate([found, more]), np.concatenate([cosines, others])
        top = np.lexsort((found, -np.round(cosines, 12)))[:k]
        return found[top], cosines[top]

    def score(self, texts: pa.Array, k: int) -> tuple[np.ndarray, list[list]]:
        """Share of positive votes, weighted by squared cosine, and the examples nearest to each text."""
        slots = np.zeros(1 << _SLOT_BITS, bool)
        slots[_slot(self.vocabulary)] = True
        values, counts, offsets = terms(texts, slots)
        place = np.minimum(np.searchsorted(self.vocabulary, values), max(0, len(self.vocabulary) - 1))
        known = np.flatnonzero(self.vocabulary[place] == values) if len(self.vocabulary) else np.zeros(0, np.int64)
        rows = np.searchsorted(known, offsets)
        result, evidence = np.full(len(texts), self.prior), [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.diff(rows)).tolist():
            own = known[rows[i] : rows[i + 1]]
            term = place[own]
            weight = (1 + np.log(counts[own])) * self.rarity[term]
            best, cosine = self.neighbours(term, weight / np.sqrt((weight**2).sum()), k)
            votes = cosine**2
            share = self.positive[best] / self.total[best]
            result[i] = (votes @ share + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
            evidence[i] = [self.doc_ids[j] for j in best[:3].tolist()]
        if self.copies:
            bags = _word_bags(texts)
            for i in np.flatnonzero(np.diff(rows) == 0).tolist():
                if copy := self.copies.get(int(bags[i])):
                    result[i] = (copy[0] / copy[1] + PRIOR_WEIGHT * self.prior) / (1 + PRIOR_WEIGHT)
                    evidence[i] = [copy[2]]
        return result, evidence

    @classmethod
    def learn(cls, documents: DataFrame, labels: DataFrame, *, id_column: str, text_column: str, label_column: str,
              per_label: int = EXAMPLES_PER_LABEL, vocabulary: int = VOCABULARY) -> ExampleIndex:
        """Index examples of ``labels``, one row per document with a label of 0 or 1.

        About ``per_label`` documents of each label are read, and of near copies mostly one.
        Examples taken at different rates are weighed back to their share of all labels.
        """
        known = labels.select(F.col(id_column).alias("doc"), F.col(label_column).cast("int").alias("label")).where("doc IS NOT NULL AND label IN (0, 1)")
        sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        rates = {label: min(1.0, per_label / n) for label, n in sizes.items()}
        draw = F.pmod(F.xxhash64(F.col("doc").cast("string"), F.lit(9)), F.lit(1_000_000)) / 1e6
        # Bounded by per_label, so the sample reaches every task whole.
        sample = known.where(draw < F.when(F.col("label") == 1, rates.get(1, 0.0)).otherwise(rates.get(0, 0.0))).dropDuplicates(["doc"])
        docs = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))

        def vectors(batches):
            for batch in batches:
                for start, stop in slices(batch.column(1)):
                    texts = batch.column(1).slice(start, stop - start)
                    values, counts, offsets = terms(texts)
                    at = pa.array(offsets, pa.int32())
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, stop - start), batch.column(2).slice(start, stop - start),
                        pa.array(_text_key(texts).view(np.int64)), pa.array(_word_bags(texts)), pa.ListArray.from_arrays(at, pa.array(values.view(np.int64))),
                        pa.ListArray.from_arrays(at, pa.array(counts.astype(np.int32))),
                    ], ["doc", "label", "key", "bag", "terms", "counts"])

        kind = docs.schema["doc"].dataType.simpleString()
        read = docs.join(F.broadcast(sample), "doc").select("doc", "text", "label").mapInArrow(
            vectors, f"doc {kind}, label int, key long, bag long, terms array<long>, counts array<int>")
        # The sample bounds the list of copies too.
        examples = kept(read.groupBy("key", "label").agg(
            F.min(F.struct("doc", "terms", "counts")).alias("x"), F.collect_list(F.struct("bag", "doc")).alias("copies")).select("label", "x.*", "copies"))
        n = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
        with_label, without = n.get(1, 0), n.get(0, 0)
        if not with_label:
            return cls._of([], np.zeros(0, np.uint64), np.zeros(0), rates, 0.0)

        seen = examples.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
            F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
        a, b, rate = F.col("a"), F.col("b"), with_label / (with_label + without)
        ratio = 2 * (a * F.log(a / ((a + b) * rate)) + F.when(b > 0, b * F.log(b / ((a + b) * max(1 - rate, 1e-9)))).otherwise(0))
        chosen = (seen.where((a >= LEAST_EXAMPLES) & (a > b)).withColumn("evidence", ratio)
                  .where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "term").limit(vocabulary).collect())
        found = {int(np.int64(r["term"]).view(np.uint64)): np.log((with_label + without) / (r["a"] + r["b"])) + 0.1 for r in chosen}
        words = np.array(sorted(found), np.uint64)
        rarity = np.array([found[int(x)] for x in words])

        def known_terms(batches):
            for batch in batches:
                values = batch.column(2).flatten().to_numpy().view(np.uint64)
                place = np.minimum(np.searchsorted(words, values), max(0, len(words) - 1))
                stays = words[place] == values if len(words) else np.zeros(len(values), bool)
                at = np.concatenate([[0], np.cumsum(stays)])[batch.column(2).offsets.to_numpy() - batch.column(2).offsets[0].as_py()]
                at = pa.array(at, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.ListArray.from_arrays(at, pa.array(place[stays], pa.int32())),
                    pa.ListArray.from_arrays(at, pa.array(batch.column(3).flatten().to_numpy()[stays]))], ["label", "doc", "terms", "counts"])

        rows = examples.select("label", "doc", "terms", "counts").mapInArrow(known_terms, f"label int, doc {kind}, terms array<int>, counts array<int>")
        marked = rows.where(F.size("terms") > 0).orderBy("doc").collect()
        plain = {r["label"]: r["count"] for r in rows.where(F.size("terms") == 0).groupBy("label").count().collect()}
        plain_positive, plain_negative = plain.get(1, 0) / rates[1], plain.get(0, 0) / rates.get(0, 1.0)
        # Two imagined examples keep the share away from 0 and 1.
        prior = (plain_positive + 0.02) / (plain_positive + plain_negative + 2)
        index = cls._of(marked, words, rarity, rates, prior)
        for r in examples.select("label", F.explode("copies").alias("copy")).select("label", "copy.*").where("bag <> 0").orderBy("doc").collect():
            entry = index.copies.setdefault(r["bag"], [0.0, 0.0, r["doc"]])
            entry[0] += r["label"] / rates[1]
            entry[1] += 1 / rates[r["label"]]
        return index

    @classmethod
    def _of(cls, rows: list, vocabulary: np.ndarray, rarity: np.ndarray, rates: dict, prior: float) -> ExampleIndex:
        """Index rows of (label, doc, terms, counts)."""
        same: dict[tuple, list] = {}
        for r in rows:
            entry = same.setdefault((tuple(r["terms"]), tuple(r["counts"])), [0.0, 0.0, r["doc"]])
            entry[0] += r["label"] / rates[1]
            entry[1] += 1 / rates[r["label"]]
        vectors = []
        for (term, counts), entry in same.items():
            term = np.array(term)
            weight = (1 + np.log(counts)) * rarity[term]
            vectors.append((term, weight / np.sqrt((weight**2).sum()), entry))
        # Examples led by the same term lie together, so that few blocks hold large weights of a term.
        vectors.sort(key=lambda v: (int(v[0][v[1].argmax()]), -float(v[1].max())))
        n_blocks = -(-len(vectors) // BLOCK)
        example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        term = np.concatenate([*(v[0] for v in vectors), np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([*(v[1] for v in vectors), np.zeros(0)])
        order = np.lexsort((example, term))
        example, term, weight = example[order], term[order], weight[order]
        most = np.zeros((len(vocabulary), n_blocks))
        np.maximum.at(most, (term, example // BLOCK), weight)
        cells = np.arange(len(vocabulary))[:, None] * n_blocks + np.arange(n_blocks + 1)[None, :]
        begins = np.searchsorted(term * n_blocks + example // BLOCK, cells)
        return cls(vocabulary, rarity, example, weight, begins, most, np.array([v[2][0] for v in vectors]),
                   np.array([v[2][1] for v in vectors]), [v[2][2] for v in vectors], prior)


def toxicity(
    documents: DataFrame,
    index: ExampleIndex,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Score every whole text by the labels of its ``neighbours`` nearest examples.

    Returns one row per row of ``documents``: its id, ``score`` (0 to 1, higher
    for texts more likely to carry the label), ``predicted`` (1 from 0.5 on) and
    ``evidence``, the ids of the three nearest examples.  Texts that share no
    term with a marked example are scored by the examples with the same words; if
    there are none, and for null and empty texts, the score is the share of the label
    among examples without a term.  Only the text is looked at.
    """
    docs = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()

    def rate(batches):
        id_type = None
        for batch in batches:
            id_type = id_type or batch.schema.field(0).type
            for start, stop in slices(batch.column(1)):
                score, evidence = index.score(batch.column(1).slice(start, stop - start), neighbours)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                    pa.array(evidence, pa.list_(id_type))], ["doc", "score", "predicted", "evidence"])

    return docs.mapInArrow(rate, f"doc {kind}, score double, predicted int, evidence array<{kind}>").withColumnRenamed("doc", id_column)
