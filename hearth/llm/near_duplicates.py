"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Texts with the same words are one class from the start.  MinHash signatures of
the classes are cut into bands; classes that share a band become candidates.
Candidates connected through any number of bands form a neighbourhood, in which
every pair is compared on its full n-gram sets.  A large neighbourhood is split
into blocks of documents, and each pair of blocks is a task of its own.  Tasks
count links and pass on a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import components, kept
from hearth.llm.words import mixed, phrases, slices, split_words

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 160
# A block of a neighbourhood holds at most about this many documents and bytes of text.
BLOCK_DOCUMENTS = 800
BLOCK_BYTES = 8_000_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows, so the fewest chance candidates, with which a pair of
    the given similarity shares a band with probability ``recall`` within ``max_hashes`` hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of each text in order, where each text's begin, and a hash of each text's whole word
    sequence.  A text with fewer than ``n`` words has one n-gram, all its words; one without words has none."""
    words = split_words(texts)
    hashes, offsets = words.hashes(), words.offsets
    grams, at = phrases(hashes, offsets, n)
    owner = np.searchsorted(offsets, at, side="right") - 1
    counts = np.diff(offsets)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], counts).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + mixed(place)), dtype=np.uint64)])
    whole = mixed(sums[offsets[1:]] - sums[offsets[:-1]] + counts.astype(np.uint64))
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = np.concatenate([grams, whole[short]])[order], owner[order]
    return grams, np.searchsorted(owner, np.arange(len(counts) + 1)), whole


def _signatures(n: int, bands: int, rows: int):
    """A map over Arrow batches of (doc, text): word-sequence hashes and the hashes of each band."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            docs, texts = batch.column(0), batch.column(1)
            for start, stop in slices(texts):
                part = texts.slice(start, stop - start)
                grams, offsets, whole = ngram_hashes(part, n)
                full = np.flatnonzero(np.diff(offsets))
                if not len(full):
                    continue
                begins = offsets[:-1][full]
                found = np.empty((len(full), bands), np.uint64)
                for band in range(bands):
                    key = np.full(len(full), band, np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        key = mixed(key + np.minimum.reduceat(grams * factor, begins))
                    found[:, band] = key
                yield pa.RecordBatch.from_arrays([
                    docs.slice(start, stop - start).take(pa.array(full)),
                    pa.array(whole[full].view(np.int64)),
                    pa.array(np.bitwise_xor.reduce(found, axis=1).view(np.int64)),
                    pa.array(np.diff(offsets)[full]),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(full) + 1) * bands, pa.int32()), pa.array(found.ravel().view(np.int64))),
                ], ["doc", "words", "check", "size", "bands"])

    return sign


def shared_counts(left: list[np.ndarray], right: list[np.ndarray] | None = None, columns: int = 4096) -> np.ndarray:
    """How many values each pair of sets has in common; every set is an array of distinct values."""
    sets = left + (right or [])
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    column, owner = column[often], owner[often]
    column = np.unique(column, return_inverse=True)[1]
    total = np.zeros((len(left), len(right) if right is not None else len(left)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [start, start + columns])
        held = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[: len(left)] @ (held[len(left) :] if right is not None else held).T
    if right is None:
        np.fill_diagonal(total, [len(x) for x in left])
    return total


def _compare(n: int, similarity: float):
    """Compare all pairs of one block, or all between two blocks, of a neighbourhood."""

    def compare(key, table):
        first, second = key[1].as_py(), key[2].as_py()
        table = table.sort_by("doc")
        docs, block, copies = (table[c].to_numpy() for c in ("doc", "block", "copies"))
        once = np.ones(len(docs), bool)
        once[1:] = docs[1:] != docs[:-1]
        texts, sets = table["text"].combine_chunks(), []
        for start, stop in slices(texts):
            grams, offsets, _ = ngram_hashes(texts.slice(start, stop - start), n)
            sets += [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        left = np.flatnonzero(once & (block == first))
        right = left if first == second else np.flatnonzero(once & (block == second))
        together = shared_counts([sets[i] for i in left], None if first == second else [sets[i] for i in right])
        sizes = np.array([len(x) for x in sets], float)
        linked = together >= similarity * (sizes[left][:, None] + sizes[right][None, :] - together) - 1e-9
        if first == second:
            np.fill_diagonal(linked, False)
            sides = [(left, linked)]
        else:
            sides = [(left, linked), (right, linked.T)]
        # The smallest document reachable through links found here.
        lead = docs.copy()
        while True:
            a = np.where(linked, lead[right][None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            after = lead.copy()
            after[left] = np.minimum(after[left], a)
            b = np.where(linked, after[left][:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max)
            after[right] = np.minimum(after[right], b)
            if (after == lead).all():
                break
            lead = after
        out = [(docs[side], m.sum(axis=1), m @ copies[other], lead[side])
               for (side, m), other in zip(sides, (right, left), strict=False)]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)]
        return pa.table(columns, names=["doc", "texts", "documents", "lead"]).filter(pa.array(columns[1] > 0))

    return compare


def near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram: int = NGRAM,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``documents``: its id, ``class_id`` (the smallest
    id reachable through links), ``copy_of`` (the smallest id with the same
    words), ``n_links`` (other documents it is linked with, each copy counted)
    and ``n_linked_texts`` (linked documents with other words, copies counted once).

    A text without words, null included, is linked with nothing and is its own
    class.  Rows without an id take no part and return nulls.  Repeated rows
    are copies of each other.  Other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall, max_hashes)
    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    some = docs.where("doc IS NOT NULL")
    signed = kept(some.mapInArrow(_signatures(ngram, bands, rows), "doc long, words long, check long, size long, bands array<long>"))
    classes = signed.groupBy("words", "check").agg(
        F.min("doc").alias("copy_of"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    banded = classes.select("copy_of", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("copy_of").alias("head"), F.max("copy_of").alias("last")).where("head < last")
    near = components(banded.join(heads.select("band", "head"), "band").select("copy_of", "head"))

    members = near.join(classes.groupBy(F.col("copy_of").alias("node")).agg(F.sum("copies").alias("copies"), F.max("size").alias("size")), "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("grams"))
    # An n-gram stands for about one word, so for six bytes of text.
    sizes = sizes.select("component", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("grams") * 6 / BLOCK_BYTES)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").select(
        F.col("node").alias("doc"), "component", "copies", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = some.join(members, "doc").select("*", other.alias("other")).select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "doc", "copies", "text")
    links = kept(tasks.groupBy("component", "first", "second").applyInArrow(
        _compare(ngram, similarity), "doc long, texts long, documents long, lead long"))

    joined = components(links.select("doc", "lead"))
    counts = links.groupBy(F.col("doc").alias("copy_of")).agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    found = (classes.select("words", "check", "copy_of", "copies")
             .join(counts, "copy_of", "left").join(joined.withColumnRenamed("node", "copy_of"), "copy_of", "left"))
    found = signed.select("doc", "words", "check").join(found, ["words", "check"]).select(
        F.col("doc").alias(id_column), F.coalesce("component", "copy_of").alias("class_id"), "copy_of",
        (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_linked_texts"))
    wordless = docs.where(r"doc IS NULL OR NOT coalesce(text, '') RLIKE '[^\\x20\\x09-\\x0D]'").select(
        F.col("doc").alias(id_column), F.col("doc").alias("class_id"), F.col("doc").alias("copy_of"),
        F.when(F.col("doc").isNotNull(), F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("doc").isNotNull(), F.lit(0).cast("long")).alias("n_linked_texts"))
    return found.union(wordless)
