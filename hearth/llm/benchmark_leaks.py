"""Find documents that hold benchmark items, word for word or slightly edited.

A stretch of text within ``e`` edits of an item shares at least
``(m - q + 1) - q * e`` of the item's q-grams with it, ``m`` being the item's
length, and these lie on neighbouring diagonals: text position minus item
position differs by at most ``e``.  So shared q-grams are counted in overlapping
bands of diagonals, bands below the bound are ruled out, and the rest is aligned
inside its band.  Items are few next to documents: they reach the tasks in
blocks of bounded size, and each block meets all documents in one scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import kept
from hearth.llm.words import folded, mixed, phrases, slices, split_words, text_bytes, words_in

GRAM = 10
EDIT_RATE = 0.08
# Items sent to the tasks at a time, in bytes of text.
BLOCK_BYTES = 4_000_000
# Shared q-grams that a task counts at a time.
MOST_HITS = 2_000_000
_SLOT_BITS = 22


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit key for the ``q`` bytes at each position (``q`` from 8 to 16)."""
    n = len(data) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    raw = data.tobytes()
    head = np.ndarray(n, "<u8", raw, 0, (1,))
    tail = np.ndarray(n, "<u8", raw, q - 8, (1,))
    return (head * np.uint64(0x9E3779B97F4A7C15)) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass
class ItemIndex:
    """Q-grams of a block of benchmark items, in order of their keys."""

    ids: list
    texts: list[bytes]
    budgets: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    items: np.ndarray
    places: np.ndarray
    slots: np.ndarray
    q: int

    @classmethod
    def of(cls, ids: list, texts: list[str | None], q: int, edit_rate: float) -> ItemIndex:
        """Index the items; those with fewer than ``q`` bytes have no q-gram and are looked up whole."""
        data, bounds, _ = folded(pa.array(texts, pa.string()))
        plain = [data[a:b].tobytes().rstrip(b" ") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        lengths = np.array([len(x) for x in plain], np.int64)
        # Fewer edits for short items, so that at least one shared q-gram is always called for.
        budgets = np.maximum(0, np.minimum((lengths * edit_rate).astype(np.int64), (lengths - q) // q))
        found = [_grams(np.frombuffer(x, np.uint8), q) for x in plain]
        keys = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        slots = np.zeros(1 << _SLOT_BITS, bool)
        slots[_slot(distinct)] = True
        return cls(
            ids, plain, budgets, lengths - q + 1 - q * budgets, distinct, np.append(first, len(keys)),
            np.repeat(np.arange(len(found)), [len(x) for x in found])[order],
            np.concatenate([*(np.arange(len(x)) for x in found), np.zeros(0, np.int64)]).astype(np.int64)[order], slots, q)


    def postings(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Everywhere that the keys at ``places`` stand in items: the items, the positions, and which of ``places`` each is of."""
        counts = self.first[places + 1] - self.first[places]
        at = np.arange(counts.sum()) + np.repeat(self.first[places] - np.cumsum(counts) + counts, counts)
        return self.items[at], self.places[at], np.repeat(np.arange(len(places)), counts)


def _slot(keys: np.ndarray) -> np.ndarray:
    return mixed(keys) >> np.uint64(64 - _SLOT_BITS)


def edits_in_band(item: bytes, text: bytes, low: int, high: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and where that stretch ends.

    Only alignments on diagonals ``low`` to ``high`` (text position minus item
    position) count.  None if it takes more than ``budget`` edits.
    """
    width, m, far = high - low + 1, len(item), len(item) + 1
    padded = np.full(m + width + 1, -1, np.int16)
    a, b = max(0, low), min(len(text), high + m)
    if a < b:
        padded[a - low : b - low] = np.frombuffer(text, np.uint8, b - a, a)
    step = np.arange(width)
    costs = np.where((step + low >= 0) & (step + low <= len(text)), 0, far)
    for i, byte in enumerate(np.frombuffer(item, np.uint8)):
        best = costs + (padded[i : i + width] != byte)
        np.minimum(best[:-1], costs[1:] + 1, out=best[:-1])
        costs = np.minimum.accumulate(best - step) + step
        if costs.min() > budget:
            return None
    at = int(costs.argmin())
    return int(costs[at]), min(len(text), at + low + m)


def _leaks(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(row, item, edits, first byte, end byte) of the best match of each item in each text."""
    data, bounds, origin = folded(texts)
    original = text_bytes(texts)[1]
    keys = _grams(data, index.q)
    at = np.flatnonzero(index.slots[_slot(keys)])
    place = np.minimum(np.searchsorted(index.keys, keys[at]), len(index.keys) - 1)
    row = np.searchsorted(bounds, at, side="right") - 1
    good = (index.keys[place] == keys[at]) & (at + index.q <= bounds[row + 1])
    at, place, row = at[good], place[good], row[good]
    if not len(at):
        return []
    # An item needs enough shared q-grams in the text as a whole before bands matter.  A q-gram that a text
    # repeats is looked up once here, with its number.
    keys, times = np.unique(row * len(index.keys) + place, return_counts=True)
    item, _, source = index.postings(keys % len(index.keys))
    pairs, which = np.unique((keys // len(index.keys))[source] * len(index.ids) + item, return_inverse=True)
    shared = np.bincount(which, times[source])
    pairs = pairs[shared >= index.needed[pairs % len(index.ids)]]
    shift = max(len(x) for x in index.texts)
    span = (int(np.diff(bounds).max()) + shift) + 3
    found = [np.zeros((2, 0), np.int64)]
    # Shared q-grams are counted by band in pieces, however often text and item repeat them.
    ends = np.cumsum(index.first[place + 1] - index.first[place])
    cuts = np.searchsorted(ends, np.arange(0, ends[-1], MOST_HITS), side="right") if len(pairs) else np.zeros(0, np.int64)
    for start, stop in zip(cuts, [*cuts[1:], len(at)]):
        item, inside, source = index.postings(place[start:stop])
        source = source + start
        pair = row[source] * len(index.ids) + item
        good = pairs[np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)] == pair
        item, pair, source = item[good], pair[good], source[good]
        band = (at[source] - bounds[row[source]] - inside[good] + shift) // (index.budgets[item] + 1) + 1
        found.append(np.stack(np.unique(np.concatenate([pair * span + band, pair * span + band - 1]), return_counts=True)))
    bands, which = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
    counts = np.bincount(which, np.concatenate([x[1] for x in found]), len(bands))
    bands = bands[counts >= index.needed[bands // span % len(index.ids)]]
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    last, aligned = None, None
    for row, item, band in zip(*(x.tolist() for x in (bands // span // len(index.ids), bands // span % len(index.ids), bands % span)), strict=True):
        if best.get((row, item), (1,))[0] == 0:
            # Bands come in order, so the first exact match is the one reported.
            continue
        budget, wanted = int(index.budgets[item]), index.texts[item]
        low = (band - 1) * (budget + 1) - shift
        high = low + 2 * (budget + 1) - 1
        begin = int(bounds[row])
        text = data[begin + max(0, low - budget) : min(int(bounds[row + 1]), begin + high + budget + len(wanted))].tobytes()
        offset = max(0, low - budget)
        # A text that repeats itself looks the same in many bands in a row.
        if (window := (item, low - offset, text)) != last:
            last, exact = window, text.find(wanted)
            aligned = (0, exact + len(wanted)) if exact >= 0 else edits_in_band(
                wanted, text, low - budget - offset, high + budget - offset, budget)
        found = aligned
        if found and (found[0], found[1]) < best.get((row, item), (budget + 1, 0, 0))[:2]:
            end = begin + offset + found[1]
            start = max(begin, end - len(wanted))
            best[row, item] = found[0], int(origin[start] - original[row]), int(origin[end - 1] + 1 - original[row])
    return [(row, item, *found) for (row, item), found in best.items()]


def _short_leaks(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """The first place where the words of each item shorter than a q-gram stand in each text, as ``_leaks`` gives it."""
    short = {text: [] for text in index.texts if 0 < len(text) < index.q}
    if not short:
        return []
    for item, text in enumerate(index.texts):
        if text in short:
            short[text].append(item)
    data, bounds, origin = folded(texts)
    original, words, found = text_bytes(texts)[1], words_in(data, bounds), []
    hashes = words.hashes() if len(data) else np.zeros(0, np.uint64)
    for n in {text.count(b" ") + 1 for text in short}:
        wanted = [text for text in short if text.count(b" ") + 1 == n]
        own = split_words(pa.array([text.decode("utf-8", "replace") for text in wanted]))
        runs, at = phrases(hashes, words.offsets, n)
        hit = np.isin(runs, phrases(own.hashes(), own.offsets, n)[0])
        seen = set()
        for first in at[hit].tolist():
            start, end = int(words.starts[first]), int(words.ends[first + n - 1])
            row, text = int(np.searchsorted(bounds, start, side="right")) - 1, data[start:end].tobytes()
            if text in short and (row, text) not in seen:
                seen.add((row, text))
                found += [(row, item, 0, int(origin[start] - original[row]), int(origin[end - 1] + 1 - original[row])) for item in short[text]]
    return found


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    gram: int = GRAM,
    edit_rate: float = EDIT_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Documents that hold a benchmark item with at most ``edit_rate`` edits per byte of the item.

    Returns one row per document and item found in it: both ids, ``edits``, and
    ``start_byte`` and ``end_byte``, about where the best match lies in the
    text's UTF-8 bytes.  Letter case, punctuation and white space do not count.

    Items shorter than ``gram`` bytes are found where their words stand unchanged.

    Null and empty texts hold nothing, and neither do null and empty items.  Repeated documents and items each get their
    own rows; a null id stays null.  Other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col(item_id_column).alias("item"), F.col(item_text_column).cast("string").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    types = {"doc": docs.schema["doc"].dataType.simpleString(), "item": items.schema["item"].dataType.simpleString()}
    schema = f"doc {types['doc']}, item {types['item']}, edits int, start_byte long, end_byte long"

    def search(index: ItemIndex):
        item_type = pa.array(index.ids).type if index.ids else pa.null()

        def over(batches):
            for batch in batches:
                ids, texts = batch.column(0), batch.column(1)
                for start, stop in slices(texts):
                    part = texts.slice(start, stop - start)
                    if found := (_leaks(index, part) if len(index.keys) else []) + _short_leaks(index, part):
                        row, item, edits, first, last = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays([
                            ids.take(pa.array([start + i for i in row])), pa.array([index.ids[i] for i in item], item_type),
                            pa.array(edits, pa.int32()), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                        ], ["doc", "item", "edits", "start_byte", "end_byte"])

        return over

    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        index = ItemIndex.of([r["item"] for r in rows], [r["text"] for r in rows], gram, edit_rate)
        # Finished before the next block is read, so one block at a time lies in memory.
        found.append(kept(docs.mapInArrow(search(index), schema)))
    return reduce(DataFrame.union, found).withColumnsRenamed({"doc": id_column, "item": item_id_column})
