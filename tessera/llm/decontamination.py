"""Find benchmark passages in documents by q-gram counting and alignment.

A passage with few edits still shares many q-grams with the benchmark item, and
all of them lie on nearly the same diagonal (place in the text minus place in
the item). So the search counts shared q-grams in overlapping bands of
diagonals. Only bands that reach the count which the edit budget guarantees are
aligned with the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.words import lower_ascii, text_slices
from tessera.sources.tables import load_table

GRAM = 12
EDITS_PERCENT = 6
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
SLICE_MATCHES = 1 << 20
IN_WORDS = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower case, with every white space byte as a blank."""
    data = lower_ascii(data)
    return np.where((data > 8) & (data < 14), np.uint8(32), data)


def _grams(data: np.ndarray, length: int = GRAM) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, 12 at most."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 4, dtype="<u8", buffer=padded, strides=(1,))
    tail = eight[4:]  # overlaps the first eight bytes by four
    if length < GRAM:
        eight, tail = (part & np.uint64((1 << 8 * min(max(size, 0), 8)) - 1) for part, size in ((eight, length), (tail, length - 4)))
    head = eight[: len(data)] * np.uint64(0x9E3779B97F4A7C15)
    return (head ^ (head >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + tail * np.uint64(0x94D049BB133111EB)


def align(item: np.ndarray, region: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends.

    Only parts that begin at ``low`` to ``high`` and alignments near their
    diagonals are tried.
    """
    width = high - low + 1
    places = np.arange(width)
    near = region[max(0, low) : max(0, low + len(item) + width)]
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), near, np.zeros(len(item) + width, np.uint8)])
    edits = np.zeros(width, dtype=np.int64)
    for i, byte in enumerate(item):
        changed = edits + (padded[i : i + width] != byte)
        changed[:-1] = np.minimum(changed[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(changed - places) + places
    best = int(np.argmin(edits))
    return int(edits[best]), low + best + len(item)


class PassageIndex:
    """The q-grams of benchmark texts, ready to search batches of documents.

    The edit budget of an item is 6 % of its bytes, or less where the count
    would guarantee nothing. Items under 12 bytes have no q-gram. They are found
    where a text holds them unchanged, as whole words.
    """

    def __init__(self, texts: list[str | None]):
        self.items = [_plain(np.frombuffer((text or "").strip().encode(), dtype=np.uint8)) for text in texts]
        sizes = np.array([len(item) for item in self.items], dtype=np.int64)
        grams = np.maximum(sizes - GRAM + 1, 0)
        self.budget = np.minimum(sizes * EDITS_PERCENT // 100, np.maximum(grams - 1, 0) // GRAM)
        self.least = grams - GRAM * self.budget
        hashes = np.concatenate([_grams(item)[:n] for item, n in zip(self.items, grams)] or [np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(sizes)), grams)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(grams) - grams, grams)
        order = np.argsort(hashes, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.sizes, self.width = sizes, self.budget + 1
        self.short = {}
        for length in range(1, GRAM):
            owners = np.flatnonzero(sizes == length)
            if len(owners):
                keys = np.array([_grams(self.items[i], length)[0] for i in owners])
                order = np.argsort(keys)
                self.short[length] = keys[order], owners[order]
        self.present = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.present[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, start, end, edits) of every passage; places count characters of the text.

        A passage that begins within an earlier one of the same item isn't listed.
        """
        for texts in text_slices(column):
            data = _plain(texts.data)
            found = [*self._long_passages(texts.offsets, data), *self._short_passages(texts.offsets, data)]
            for row, which, start, end, edits in found:
                begin = texts.offsets[row]
                before = int(np.count_nonzero((texts.data[begin:start] & 0xC0) != 0x80))
                inside = int(np.count_nonzero((texts.data[start:end] & 0xC0) != 0x80))
                yield texts.first + row, which, before, before + inside, edits

    def _short_passages(self, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Whole words that equal an item under 12 bytes."""
        if not self.short or not len(data):
            return
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before, after = edge.copy(), edge
        before[1:] |= ~IN_WORDS[data]
        after[:-1] |= ~IN_WORDS[data]
        starts = np.flatnonzero(before[:-1])
        stops = offsets[np.searchsorted(offsets, starts, side="right")]
        for length, (keys, owners) in self.short.items():
            at = starts[starts + length <= stops]
            at = at[after[at + length]]
            hashes = _grams(data, length)[at]
            first, last = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
            for i in np.flatnonzero(last > first):
                row = int(np.searchsorted(offsets, at[i], side="right")) - 1
                for which in owners[first[i] : last[i]]:
                    yield row, int(which), int(at[i]), int(at[i]) + length, 0

    def _long_passages(self, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        until: dict[tuple[int, int], int] = {}
        for doc, item, low in self._full_bands(offsets, data):
            budget, pattern = int(self.budget[item]), self.items[item]
            high, begin = low + 3 * budget + 1, int(offsets[doc])
            if high < until.get((doc, item), 0):
                continue
            region = data[begin : int(offsets[doc + 1])]
            edits, end = align(pattern, region, low - budget, high)
            if edits > budget or end > len(region) or end == until.get((doc, item)):
                continue
            until[doc, item] = end
            back = len(region) - end
            _, length = align(pattern[::-1], region[::-1], back, back + budget)
            yield doc, item, begin + max(0, len(region) - length), begin + end, edits

    def _full_bands(self, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, lowest diagonal) of bands that share enough q-grams with the item, along with the next band.

        Matches are counted about a million at a time. Bands that later matches
        can't reach are then judged and forgotten, so memory doesn't depend on
        how often texts and items repeat the same characters.
        """
        if not len(self.hashes) or not len(data):
            return
        hashes = _grams(data)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        doc = np.searchsorted(offsets, at, side="right") - 1
        same = (self.hashes[gram] == hashes[at]) & (at + GRAM <= offsets[doc + 1])
        at, gram, doc = at[same], gram[same], doc[same]
        # Texts are counted as if they lay so far apart that no band touches two of them.
        longest, widest = int(self.sizes.max()), int(self.width.max())
        room = longest + 2 * widest
        begins = offsets + room * np.arange(1, len(offsets) + 1)
        place, span = at - offsets[doc] + begins[doc], int(begins[-1]) + room
        upto = np.cumsum(self.count[gram])
        total = int(upto[-1]) if len(upto) else 0
        cells, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, total, SLICE_MATCHES):
            match = np.arange(start, min(start + SLICE_MATCHES, total))
            hit = np.searchsorted(upto, match, side="right")
            entry = self.first[gram[hit]] + match - upto[hit] + self.count[gram[hit]]
            item = self.owner[entry]
            new, times = np.unique(item * span + (place[hit] - self.place[entry]) // self.width[item], return_counts=True)
            cells, which = np.unique(np.concatenate([cells, new]), return_inverse=True)
            shared = np.bincount(which, np.concatenate([shared, times])).astype(np.int64)
            item, band = np.divmod(cells, span)
            done = (band + 2) * self.width[item] <= place[hit[-1]] - self.sizes[item]
            if match[-1] == total - 1:
                done[:] = True
            both = shared.copy()
            both[:-1] += np.where(cells[1:] == cells[:-1] + 1, shared[1:], 0)
            full = np.flatnonzero(done & (both >= self.least[item]))
            low = band[full] * self.width[item[full]]
            text = np.searchsorted(begins - longest - widest, low, side="right") - 1
            yield from zip(text.tolist(), item[full].tolist(), (low - begins[text]).tolist())
            cells, shared = cells[~done], shared[~done]


def _indexes(benchmark: DataFrame, key: str, text: str) -> Iterator[tuple[pa.Array, PassageIndex]]:
    """Indexes of the benchmark in blocks of about 8 MB, so each is small enough to send to every task."""
    items = benchmark.select(key, text).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block).toArrow()
        yield rows.column(0).combine_chunks(), PassageIndex(rows.column(1).to_pylist())


def find_passages(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in ``df`` (``doc_id``, ``text``): one row per document, item and place.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the
    text) and ``edits``. Case and the kind of white space don't count as edits.
    Null and empty texts, and an empty benchmark, give no rows.
    """
    kinds = [frame.select(name).schema[0].dataType.simpleString() for frame, name in ((df, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start bigint, end bigint, edits int"
    found = None
    for ids, index in _indexes(benchmark, "item_id", "text"):

        def search(batches: Iterator[pa.RecordBatch], ids=ids, index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = sorted(index.search(batch.column(1)))
                row, item, *places = (np.array([hit[i] for hit in hits], dtype=np.int64) for i in range(5))
                columns = [batch.column(0).take(pa.array(row)), ids.take(pa.array(item)), *map(pa.array, places)]
                columns[-1] = columns[-1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "start", "end", "edits"])

        part = df.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``text`` holds no benchmark passage, with all their columns."""
    for _, index in _indexes(benchmark, "item_id", "text"):
        place = df.columns.index("text")

        def clean(batches: Iterator[pa.RecordBatch], index=index, place=place) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                keep[[hit[0] for hit in index.search(batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        df = df.mapInArrow(clean, df.schema)
    return df


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the benchmark that a document repeats."""
    return find_passages(load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark"))
