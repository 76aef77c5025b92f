"""Remove passages that an earlier document already holds.

Documents are parsed against the text of all documents before them, as in
relative Lempel-Ziv compression.  The reference is an index of ``window``-word
phrases and the place where each first occurs.  A match starts where a phrase is
found in an earlier document and grows while the next phrase is found right
behind it there, so it has ``window`` words or more.  Matches are taken greedily
as factors, each going on where the one before it ends.  Phrases that straddle two
factors are looked up like any other, so no repeated phrase is missed where they meet.

The index never exists in one place.  Documents lie in blocks of consecutive
ids; each block sends every distinct phrase hash and its place once, to the index
part that owns the hash, and gets back the places of those that an earlier block
holds.  Repeats inside a block are settled in the block itself.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.llm.words import phrases, slices, split_words

WINDOW = 13
# Text per block: what one task holds of documents and, in phrase hashes, of the index.
BLOCK_BYTES = 8_000_000

PARSED = ("doc long, n_words long, n_removed long, factors array<struct<start:int,words:int,source:long,source_start:int>>, "
          "kept_text string")
_FACTOR = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())])


@dataclass
class Places:
    """Words of a block where a repeated phrase starts, in order, and the document and word where it first occurs."""

    at: np.ndarray
    source: np.ndarray
    source_start: np.ndarray

    def __getitem__(self, which) -> Places:
        return Places(self.at[which], self.source[which], self.source_start[which])


_NOWHERE = Places(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))


@dataclass
class BlockPhrases:
    """Phrases of a block.

    ``distinct`` are their hashes in order, and ``doc`` and ``start`` the document and word where each first
    occurs.  Per occurrence there is its hash's ``index``, the word ``at`` which it starts in the block, and
    whether it is ``repeated``, which means that a document with a smaller id in the block holds it.
    """

    distinct: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    index: np.ndarray
    at: np.ndarray
    repeated: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> BlockPhrases:
        text, ids = table["text"].combine_chunks(), table["doc"].to_numpy()
        parts, places, offsets, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in slices(text):
            words = split_words(text.slice(start, stop - start))
            found, at = phrases(words.hashes(), words.offsets, window)
            base = offsets[-1][-1]
            parts.append(found)
            places.append((at + base).astype(np.int32))
            offsets.append(words.offsets[1:] + base)
            counts.append(np.diff(np.searchsorted(at, words.offsets)))
        # A block's arrays are most of what its task holds, so each goes as soon as it has served.
        hashes, at, begins = np.concatenate(parts), np.concatenate(places), np.concatenate(offsets)[:-1]
        del parts, places
        # Rows are in order of id, so the first occurrence of a hash has the smallest.
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        distinct, first = hashes[new], order[new]
        del hashes
        index = np.empty(len(order), np.int32)
        index[order] = np.cumsum(new, dtype=np.int32) - 1
        del order, new
        row = np.searchsorted(begins, at[first], side="right") - 1
        doc, start = ids[row], (at[first] - begins[row]).astype(np.int32)
        return cls(distinct, doc, start, index, at, np.repeat(ids, np.concatenate(counts)) > doc[index])


def _packed(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then their second ones, and so on; a shuffle compresses the many that are zero."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), kind)


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by("doc")


def repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    keep_spacing: bool = False,
    block_bytes: int = BLOCK_BYTES,
    carry: list[str] | None = None,
) -> DataFrame:
    """Parse every document against all documents with a smaller id and cut what repeats.

    Returns one row per document: its id, ``n_words``, ``n_removed``, the
    ``factors`` and ``kept_text``, the words left over, joined by one space or, with
    ``keep_spacing``, followed by the white space they had.  A factor has its first word
    ``start`` and length ``words``, and says where an earlier document has the same
    words: from word ``source_start`` of document ``source``.  Words count from 0.

    Null and empty texts have no words.  Rows that share an id count as one
    document's parts: they do not repeat each other, and words count from the start of
    the row.  Rows without an id have no
    place among the others: they stay whole and cut nothing elsewhere.  Of the
    other columns, those named in ``carry`` are returned as they are, in a struct
    ``carried``.
    """
    every = documents.select(
        F.col(id_column).cast("long").alias("doc"), F.struct(*[F.col(f"`{c}`") for c in carry or [id_column]]).alias("rest"),
        F.col(text_column).cast("string").alias("text"))
    docs = every.where("doc IS NOT NULL")
    rest = docs.schema["rest"].dataType
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    shares = [i / n_blocks for i in range(1, n_blocks)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc", shares, 100 * n_blocks)).first()[0] or [])) if shares else []

    def block_of(batches):
        for batch in batches:
            at = np.searchsorted(np.array(bounds, np.int64), batch.column(0).to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), *batch.columns], ["block", *batch.schema.names])

    blocks = docs.mapInArrow(block_of, StructType.fromDDL("block long, doc long").add("rest", rest).add("text", "string"))

    def part_of(distinct: np.ndarray) -> np.ndarray:
        """Index parts are equal ranges of hashes; hashes come in order."""
        return ((distinct >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)

    def ask(key, table):
        found = BlockPhrases.of(_in_order(table), window)
        parts, cuts = np.unique(part_of(found.distinct), return_index=True)
        cuts = [*cuts.tolist(), len(found.distinct)]
        runs = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        # Steps between neighbouring hashes, and ids less the block's smallest, are small numbers.
        least = found.doc.min(initial=np.iinfo(np.int64).max)
        return pa.table({
            "part": pa.array(parts.astype(np.int64)), "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "hashes": pa.array([_packed(np.diff(found.distinct[x], prepend=np.uint64(0))) for x in runs], pa.binary()),
            "least": pa.array([int(least)] * len(parts), pa.int64()),
            "docs": pa.array([_packed(found.doc[x] - least) for x in runs], pa.binary()),
            "starts": pa.array([_packed(found.start[x]) for x in runs], pa.binary()),
        })

    def answer(table):
        table = table.sort_by("block")
        asked = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in table["hashes"]]
        ends = np.cumsum([len(x) for x in asked])
        together = np.concatenate(asked)
        del asked
        order = np.argsort(together, kind="stable")
        together = together[order]
        new = np.ones(len(together), bool)
        new[1:] = together[1:] != together[:-1]
        del together
        # Of equal hashes, the first comes from the earliest block.
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(order[new], np.diff(np.append(np.flatnonzero(new), len(order))))
        del order, new
        seen = first != np.arange(len(first))
        docs = np.concatenate([_unpacked(x, np.int64) + least for x, least in zip(table["docs"], table["least"].to_numpy(), strict=True)])
        starts = np.concatenate([_unpacked(x, np.int32) for x in table["starts"]])
        firsts = [x[y] for x, y in zip(np.split(first, ends[:-1]), np.split(seen, ends[:-1]), strict=True)]
        return pa.table({
            "block": table["block"], "part": table["part"],
            "seen": pa.array([np.packbits(x).tobytes() for x in np.split(seen, ends[:-1])], pa.binary()),
            "docs": pa.array([_packed(docs[x]) for x in firsts], pa.binary()),
            "starts": pa.array([_packed(starts[x]) for x in firsts], pa.binary()),
        })

    def parse(_, texts, answers):
        texts = _in_order(texts)
        found = BlockPhrases.of(texts, window)
        cuts = [*np.unique(part_of(found.distinct), return_index=True)[1].tolist(), len(found.distinct)]
        doc, start, seen = found.doc, found.start, np.zeros(len(found.distinct), bool)
        answers = answers.sort_by("part")
        for at, (bits, docs, starts) in enumerate(zip(answers["seen"], answers["docs"], answers["starts"], strict=True)):
            bits = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=cuts[at + 1] - cuts[at])
            where = cuts[at] + np.flatnonzero(bits)
            seen[where], doc[where], start[where] = True, _unpacked(docs, np.int64), _unpacked(starts, np.int32)
        taken = found.repeated | seen[found.index]
        at, index = found.at[taken].astype(np.int64), found.index[taken]
        del found, taken, seen
        return _cut(texts, Places(at, doc[index], start[index]), window, keep_spacing)

    def whole(batches):
        for batch in batches:
            yield from _cut(pa.Table.from_batches([batch]), _NOWHERE, window, keep_spacing).to_batches()

    questions = blocks.groupBy("block").applyInArrow(ask, "part long, block long, hashes binary, least long, docs binary, starts binary")
    answers = questions.groupBy("part").applyInArrow(answer, "block long, part long, seen binary, docs binary, starts binary")
    result = StructType.fromDDL(PARSED).add("rest", rest)
    parsed = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, result)
    parsed = parsed.union(every.where("doc IS NULL").mapInArrow(whole, result))
    carried = [F.col("rest").alias("carried")] if carry else []
    return parsed.select(F.col("doc").alias(id_column), "n_words", "n_removed", "factors", "kept_text", *carried)


def _factors(found: Places, window: int) -> tuple[np.ndarray, np.ndarray, Places]:
    """First words and lengths of the factors that cover all repeated phrases, and the places their matches start from.

    A match is a run of phrases that follow each other in the source too.  A factor ends with its match; the
    next one is the last match to start by then, and takes the words from there on.
    """
    new = np.ones(len(found.at), bool)
    new[1:] = (np.diff(found.at) != 1) | (np.diff(found.source) != 0) | (np.diff(found.source_start) != 1)
    opens = np.flatnonzero(new)
    begins = found.at[opens].tolist()
    ends = (found.at[np.append(opens[1:], len(new))[: len(opens)] - 1] + window).tolist()
    taken, starts, i, end = [], [], 0, 0
    while i < len(begins):
        taken.append(i)
        starts.append(max(begins[i], end))
        end = ends[i]
        i = max(i + 1, bisect_right(begins, end) - 1)
    taken, starts = np.array(taken, np.int64), np.array(starts, np.int64)
    return starts, np.array(ends, np.int64)[taken] - starts, found[opens[taken]]


def _cut(texts: pa.Table, found: Places, window: int, keep_spacing: bool) -> pa.Table:
    """Rows of ``PARSED``, given the places of repeated phrases."""
    column, base, rows = texts["text"].combine_chunks(), 0, []
    for start, stop in slices(column):
        words = split_words(column.slice(start, stop - start))
        n, offsets = len(words.starts), words.offsets
        here = found[np.searchsorted(found.at, base) : np.searchsorted(found.at, base + n)]
        here.at = here.at - base
        base += n
        opens, lengths, matches = _factors(here, window)
        cover = np.zeros(n + 1, np.int64)
        np.add.at(cover, opens, 1)
        np.add.at(cover, opens + lengths, -1)
        removed = np.cumsum(cover[:-1]) > 0
        kept = np.flatnonzero(~removed)
        # A kept word takes the white space after it along, but for the last one of a document.
        ends = words.ends[kept]
        last = np.ones(len(kept), bool)
        owner = words.owners()[kept]
        last[:-1] = owner[1:] != owner[:-1]
        data = words.data.copy()
        if keep_spacing:
            ends[~last] = words.starts[kept[~last] + 1]
        else:
            data[ends[~last]] = 0x20
            ends[~last] += 1
        edge = np.zeros(len(data) + 1, np.int8)
        np.add.at(edge, words.starts[kept], 1)
        np.add.at(edge, ends, -1)
        stays = np.cumsum(edge[:-1], dtype=np.int8) > 0
        text_ends = np.concatenate([[0], np.cumsum(stays)])[words.bounds]
        counts = np.concatenate([[0], np.cumsum(removed)])[offsets]
        first = offsets[np.searchsorted(offsets, opens, side="right") - 1]
        factor = pa.StructArray.from_arrays([
            pa.array(opens - first, pa.int32()), pa.array(lengths, pa.int32()), pa.array(matches.source, pa.int64()),
            pa.array(matches.source_start + opens - matches.at, pa.int32())], fields=list(_FACTOR))
        part = texts.slice(start, stop - start)
        rows.append(pa.table({
            "doc": part["doc"], "n_words": np.diff(offsets), "n_removed": np.diff(counts),
            "factors": pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, offsets), pa.int32()), factor),
            "kept_text": pa.LargeStringArray.from_buffers(
                stop - start, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(data[stays])).cast(pa.string()),
            "rest": part["rest"],
        }))
    return pa.concat_tables(rows) if rows else pa.table({
        "doc": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
        "factors": pa.array([], pa.list_(_FACTOR)),
        "kept_text": pa.array([], pa.string()), "rest": texts["rest"].slice(0, 0),
    })
