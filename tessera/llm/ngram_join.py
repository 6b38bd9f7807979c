"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The join is a product of the document by n-gram incidence matrix with its own
transpose: it counts the n-grams that two documents share. Four steps keep that
product small without losing a link:

1. Documents with equal n-gram sets count as one.
2. Two linked sets differ in few members, by a bound that follows from their
   sizes. Each set is cut into more parts than that, so linked sets have an
   equal part that isn't empty.
3. Sets with an equal part are compared by a profile: counts of their members by
   hash value, more of them for larger sets. Profiles of linked sets can't differ by
   more than the bound either. Sets that pass, directly or through others, form a block.
4. The matrix product runs within blocks only, in tiles of documents and
   n-grams. Pairs whose count stays below the bound of their sizes are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.documents import load_documents
from tessera.llm.prefilter import maybe_among
from tessera.llm.words import find_words, hash_spans, lower_ascii, mix, text_slices, window_hashes
from tessera.session import materialize

WORDS, PERCENT = 4, 85
GROWTH = 1.4
PROFILE, PER_COUNT = 64, 8
PROFILE_CELLS = 2_000_000
SEEDS = 6
TILE_DOCS, TILE_NGRAMS = 512, 4096
BLOCK_DOCS, BLOCK_NGRAMS = 2000, 4_000_000
SORT_MEMBERS = 500_000
FEW_SETS = 64


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    A text of fewer words counts as one n-gram; one without words has none.
    """
    for texts in text_slices(column):
        data = lower_ascii(texts.data)
        found = find_words(data, texts.offsets)
        hashes = hash_spans(data, found.starts, found.ends)
        windows = window_hashes(hashes, words)
        for first, last in zip(found.bounds[:-1], found.bounds[1:]):
            if last - first >= words:
                yield np.unique(windows[first : last - words + 1])
            else:
                yield window_hashes(hashes[first:last], last - first) if last > first else hashes[:0]


@lru_cache(maxsize=256)
def _level(number: int, percent: int) -> tuple[int, int, np.ndarray, int]:
    """Sizes that a level serves (above the first, up to the second), where parts begin, empty parts allowed."""
    low = _level(number - 1, percent)[1] if number else 0
    high = max(low + 1, int(low * GROWTH))
    differing = 2 * high * (100 - percent) // (100 + percent)
    smallest = (low + 1) * percent / 100
    spare = round(2 * (differing + 1) * np.exp(-smallest / (differing + 1)))
    parts = differing + 1 + spare if differing else 0
    return low, high, np.array([(i << 64) // parts for i in range(parts)], dtype=np.uint64), spare


def set_parts(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set; linked sets have one in common.

    Parts are ranges of the members' hash values. If too many are empty for the
    bound, the set is cut again by other hash values. A partner for which that
    matters has as many empty parts and does the same. Parts that are still
    empty in the last round are returned too. A level serves the pairs whose
    larger set has its sizes, so a set takes part in those of all sets that are
    large enough to link with it.
    """
    keys = [members[:0]]
    for level in count():
        low, high, edges, spare = _level(level, percent)
        if low >= len(members) * 100 // percent:
            break
        if high < len(members) or not len(edges):
            continue
        for seed in range(SEEDS):
            values = np.sort(mix(members ^ np.uint64(seed))) if seed else members
            begin = np.append(np.searchsorted(values, edges), len(values))
            sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
            part = sums[begin[1:]] - sums[begin[:-1]]
            name = np.uint64((level * SEEDS + seed) << 32) + np.arange(len(edges), dtype=np.uint64)
            full = begin[1:] > begin[:-1]
            enough = len(edges) - np.count_nonzero(full) <= spare
            keys.append(mix(mix(name) + part)[full | (not enough and seed == SEEDS - 1)])
            if enough:
                break
    return np.concatenate(keys)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the place of the first set that links join it to, itself included."""
    sizes = np.array([len(members) for members in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    rows, columns = _incidence([sets[i] for i in order])
    group = np.arange(len(sets))
    for top in range(0, len(sets), TILE_DOCS):
        upper = slice(top, top + TILE_DOCS)
        for side in range(top, len(sets), TILE_DOCS):
            lower = slice(side, side + TILE_DOCS)
            if sizes[upper][-1] * 100 < sizes[side] * percent:
                break
            overlap = _overlap(rows, columns, upper, lower, len(sets))
            total = sizes[upper, None] + sizes[None, lower]
            _merge(group, *(x + at for x, at in zip(np.nonzero(overlap * (100 + percent) >= percent * total), (top, side))))
    place = np.full(len(sets), len(sets))
    np.minimum.at(place, group, order)
    joined = np.empty(len(sets), dtype=np.int64)
    joined[order] = place[group]
    return joined


def _incidence(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the document by n-gram matrix, in order of columns, for n-grams that two or more sets have.

    N-grams are sorted one range of hash values at a time, which bounds the memory for it.
    """
    ranges = sum(map(len, sets)) // SORT_MEMBERS + 1
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    bounds = np.array([[0, *np.searchsorted(members, edges), len(members)] for members in sets], dtype=np.int64).reshape(-1, ranges + 1)
    rows, columns, width = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0
    for begin, end in zip(bounds.T[:-1], bounds.T[1:]):
        values = np.concatenate([np.zeros(0, np.uint64), *(members[i:j] for members, i, j in zip(sets, begin, end))])
        order = np.argsort(values, kind="stable")
        values = values[order]
        same = np.concatenate([[False], values[1:] == values[:-1], [False]])
        before, after = same[: len(values)], same[1 : len(values) + 1]
        shared, first = before | after, after & ~before
        rows.append(np.repeat(np.arange(len(sets), dtype=np.int32), end - begin)[order[shared]])
        columns.append((np.cumsum(first)[shared] + width - 1).astype(np.int32))
        width += np.count_nonzero(first)
    return np.concatenate(rows), np.concatenate(columns)


def _overlap(rows, columns, upper: slice, lower: slice, docs: int) -> np.ndarray:
    """Shared n-grams of two tiles of documents, added up over tiles of n-grams."""
    tall, wide = min(upper.stop, docs) - upper.start, min(lower.stop, docs) - lower.start
    overlap = np.zeros((tall, wide), dtype=np.float64)
    last = int(columns[-1]) + 1 if len(columns) else 0
    for first in range(0, last, TILE_NGRAMS):
        part = slice(*np.searchsorted(columns, (first, first + TILE_NGRAMS)))
        width = min(TILE_NGRAMS, last - first)
        tiles = []
        for tile, height in ((upper, tall), (lower, wide)):
            inside = (rows[part] >= tile.start) & (rows[part] < tile.stop)
            cells = np.zeros((height, width), dtype=np.float32)
            cells[rows[part][inside] - tile.start, columns[part][inside] - first] = 1
            tiles.append(cells)
        overlap += tiles[0] @ tiles[1].T
    return overlap


def _merge(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups at the two ends of every link."""
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        target = np.arange(len(group))
        np.minimum.at(target, np.maximum(a, b), np.minimum(a, b))
        while (target[target] != target).any():
            target = target[target]
        group[:] = target[group]


def _nodes(column: pa.Array, words: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Name of each text's n-gram set (none if it is empty), and the set."""
    for members in ngram_sets(column, words):
        yield int(mix(members).sum(dtype=np.uint64).view(np.int64)) if len(members) else None, members


def _describe(words: int):
    """Per document: name, size and profile of its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, profiles = [], [], []
            for node, members in _nodes(batch.column(2), words):
                nodes.append(node)
                sizes.append(len(members))
                width = max(PROFILE, 1 << (len(members) // PER_COUNT).bit_length())
                counts = np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width)
                profiles.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(profiles, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns], names=["doc_id", "version", "n_shingles", "node", "profile"]
            )

    return describe


def _cut(words: int, percent: int):
    """The parts of every set, once for equal sets of a batch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {}
            for node, members in _nodes(batch.column(0), words):
                if node is not None and node not in parts:
                    parts[node] = set_parts(members, percent)
            nodes = np.repeat(np.array(list(parts), dtype=np.int64), [len(keys) for keys in parts.values()])
            keys = np.concatenate([np.zeros(0, np.uint64), *parts.values()]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys)], names=["node", "part"])

    return cut


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup the batches of a partition sorted by ``column``, so that none cuts a group.

    Yields tables and where their groups start, with the end of the last one.
    """
    waiting: list[pa.RecordBatch] = []

    def regrouped() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        values = table[column].to_numpy()
        return table, np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))

    for batch in batches:
        if not len(batch):
            continue
        values = batch[column].to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if last or waiting and waiting[-1][column][-1].as_py() != values[0]:
            if last:
                waiting.append(batch.slice(0, last))
            yield regrouped()
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield regrouped()


@dataclass
class Profiles:
    """Profiles of any width, one after the other: where each begins, and its width (a power of two)."""

    counts: np.ndarray
    begins: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Profiles:
        profiles = column.to_pylist()
        widths = np.array([len(profile) for profile in profiles], dtype=np.int64)
        return cls(np.frombuffer(b"".join(profiles), np.uint8), np.cumsum(widths) - widths, widths)

    def folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Profiles of ``rows`` as sets of ``width`` counts, as a narrower profile would have them."""
        places = self.begins[rows, None] + np.arange(width)
        total = self.counts[places].astype(np.int32)
        for fold in range(1, int(self.widths[rows].max(initial=0)) // width):
            wide = self.widths[rows] > fold * width
            total[wide] += self.counts[places[wide] + fold * width]
        return np.minimum(total, 255)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sum of the differences between the profiles of each pair of rows."""
        widths, found = np.minimum(self.widths[left], self.widths[right]), np.zeros(len(left), np.int64)
        for width in np.unique(widths):
            pairs = np.flatnonzero(widths == width)
            for some in np.array_split(pairs, len(pairs) * width // PROFILE_CELLS + 1):
                found[some] = np.abs(self.folded(left[some], width) - self.folded(right[some], width)).sum(axis=1)
        return found


def _allowed(sizes: np.ndarray, profiles: Profiles, left: np.ndarray, right, percent: int) -> np.ndarray:
    """Whether sizes and profiles allow a link between rows ``left`` and ``right``."""
    right = np.broadcast_to(right, left.shape)
    most = (sizes[left] + sizes[right]) * (100 - percent)
    fits = np.abs(sizes[left] - sizes[right]) * (100 + percent) <= most
    fits[fits] = profiles.apart(left[fits], right[fits]) * (100 + percent) <= most[fits]
    return fits


def _reach(sizes: np.ndarray, profiles: Profiles, waiting: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that join the rows ``waiting`` as all allowed pairs would.

    Each row reached is compared only with those not reached yet, so many near
    copies of one text take few comparisons.
    """
    reached = []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        row = reached.pop()
        pieces = np.array_split(waiting, len(waiting) // 100_000 + 1)
        fits = np.concatenate([_allowed(sizes, profiles, some, row, percent) for some in pieces])
        found, waiting = waiting[fits], waiting[~fits]
        if len(found):
            reached.extend(found)
            yield np.full(len(found), row), found


def _tie(percent: int):
    """Pairs of sets with an equal part whose sizes and profiles allow a link."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "part"):
            nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
            profiles = Profiles.of(table["profile"])
            ends = np.repeat(starts[1:], np.diff(starts))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            spans = np.diff(starts)
            for group in np.flatnonzero(spans > FEW_SETS):
                for row, found in _reach(sizes, profiles, np.arange(starts[group], starts[group + 1]), percent):
                    left.append(row)
                    right.append(found)
            few = spans <= FEW_SETS
            rows = np.flatnonzero(np.repeat(few, spans))
            for step in range(1, int(spans[few].max(initial=0))):
                rows = rows[rows + step < ends[rows]]
                for some in np.array_split(rows, len(rows) // 100_000 + 1):
                    fits = some[_allowed(sizes, profiles, some, some + step, percent)]
                    left.append(fits)
                    right.append(fits + step)
                if step % 8 == 0:
                    left, right = _forest(left, right, len(nodes))
            left, right = _forest(left, right, len(nodes))
            yield _pairs(np.unique(np.stack([nodes[left[0]], nodes[right[0]]]), axis=1).T.tolist())

    return tie


def _forest(left: list[np.ndarray], right: list[np.ndarray], size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Fewer pairs that join the same rows."""
    group = np.arange(size)
    _merge(group, np.concatenate(left), np.concatenate(right))
    rows = np.flatnonzero(group != np.arange(size))
    return [group[rows]], [rows]


def _compare(words: int, percent: int):
    """Links within each block of a partition that is sorted by block.

    Texts become sets batch by batch, so a block is held as numbers only.
    """

    def links(sets: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        nodes = list(sets)
        joined = link_sets(list(sets.values()), percent)
        return [(nodes[i], nodes[j]) for i, j in enumerate(joined) if i != j]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sets = None, {}
        for batch in batches:
            names = zip(batch["block"].to_pylist(), batch["node"].to_pylist())
            for (block, node), members in zip(names, ngram_sets(batch["text"], words)):
                if block != current:
                    yield _pairs(links(sets))
                    current, sets = block, {}
                sets[node] = members
        yield _pairs(links(sets))

    return compare


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _grouped(df: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``df``: ``doc_id``, ``version`` (a hash of the text), ``n_shingles``, ``node`` and ``label``.

    Rows with equal n-gram sets have the same ``node``, and rows that links
    join have the same ``label``. Both are null for texts without words.
    """
    documents = df.select("doc_id", F.xxhash64("text").alias("version"), "text")
    kind = df.select("doc_id").schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, version bigint, n_shingles bigint, node bigint, profile binary"
    described = materialize(documents.mapInArrow(_describe(words), schema), "ngram-sets")
    one = F.min(F.struct(F.col("doc_id").isNull(), "version", "doc_id")).alias("one")
    nodes = described.where("node IS NOT NULL").groupBy("node", "n_shingles", "profile").agg(one)

    parts = df.select("text").mapInArrow(_cut(words, percent), "node bigint, part bigint")
    # Near copies have most parts in common. Parts that the same sets share are one, named after these sets.
    order = Window.partitionBy("part").orderBy("node")
    first = F.coalesce(F.lag("node").over(order) != F.col("node"), F.lit(True))
    name = F.bit_xor(F.xxhash64("node")).over(Window.partitionBy("part"))
    several = F.count(F.lit(1)).over(Window.partitionBy("part")) > 1
    shared = parts.where("part IS NOT NULL").withColumn("first", first).where("first").withColumn("several", several)
    shared = shared.withColumn("name", name).where("several").select(F.col("name").alias("part"), "node").distinct()
    profiled = shared.join(nodes.select("node", "n_shingles", "profile"), "node").repartition("part")
    ties = profiled.sortWithinPartitions("part").mapInArrow(_tie(percent), "a bigint, b bigint")
    blocks = materialize(components(ties).withColumnRenamed("label", "block"), "blocks")

    members = materialize(blocks.join(nodes, "node").select("node", "n_shingles", "one.version", F.col("one.doc_id").alias("one_id"), "block"), "members")
    size = F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_NGRAMS)
    tiles = members.groupBy("block").agg(F.ceil(size).cast("int").alias("tiles"))
    near = documents.where(maybe_among("version", members, "version"))
    groups = components(_links(near, members.drop("n_shingles").join(tiles, "block"), words, percent))
    return described.drop("profile").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))


def similar_documents(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``df`` (``doc_id``, ``text``) joined by similarity of ``percent`` or more.

    Returns a row per document: ``doc_id``, ``n_shingles`` (distinct n-grams)
    and ``component_id``, the smallest id that links lead to. Documents without
    words, or without text, link with nothing. Rows may repeat an id; each row
    counts as a document of its own.
    """
    grouped = materialize(_grouped(df, words, percent), "grouped")
    least = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_each(df: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of every group of similar texts in column ``text``, with all its columns.

    The row with the smallest ``doc_id`` stays. Texts without words all stay.
    """
    grouped = materialize(_grouped(df, words, percent), "grouped").where("label IS NOT NULL")
    row = F.struct("doc_id", "version")
    best = grouped.groupBy("label").agg(F.min(row).alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = materialize(
        grouped.join(best, "label").select(F.col("doc_id").alias("__id"), F.col("version").alias("__version"), (row == F.col("best")).alias("__best")).distinct(),
        "crowded",
    )
    rows = df.withColumn("__text", F.xxhash64("text")).withColumn("__near", maybe_among("__text", crowded, "__version"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__version"))
    alone = rows.where("__near").join(crowded, same, "left_anti")
    chosen = rows.where("__near").join(crowded.where("__best"), same, "left_semi").dropDuplicates(["doc_id", "__text"])
    return rows.where("NOT __near").union(alone).union(chosen).select(df.columns)


def _links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the sets of each block. Large blocks are compared tile by tile in separate tasks."""
    tile = F.pmod(F.hash("node"), F.col("tiles"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least(tile, other).alias("i"), F.greatest(tile, other).alias("j")),
    )
    same = F.col("doc_id").eqNullSafe(F.col("one_id")) & (documents["version"] == members["version"])
    texts = documents.join(members, same).withColumn("pair", F.explode(pairs))
    texts = texts.select(F.xxhash64("block", "pair").alias("block"), "node", "text")
    return (
        texts.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_compare(words, percent), "a bigint, b bigint")
    )


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 85 % of their distinct four-word shingles, grouped."""
    return similar_documents(load_documents(spark, data_dir), WORDS, PERCENT)
