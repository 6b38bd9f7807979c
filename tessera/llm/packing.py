"""Pack documents into token sequences of fixed capacity with little padding.

Only the number of pieces of each length matters to a packing, so the search
sees a table of at most ``capacity`` rows however large the corpus is. It is a
bin completion search: open a sequence with the longest piece left, fill the
rest in the best way that no other filling dominates, and repeat this filling
as often as the pieces allow. Branches that can't beat the best packing so far
are cut by their waste. The pieces then look up their places in the plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.numbering import number_within
from tessera.llm.tokens import encoder
from tessera.llm.words import text_slices
from tessera.session import materialize

CAPACITY = 1024
END_ID = 2
# Tokens that the vocabulary has beside its ranks.
ADDED_TOKENS = (("<|endoftext|>", 50256),)
SEARCH_NODES = 500
FILLINGS = 8
FILLING_STEPS = 100


def cut_documents(df: DataFrame, key: str, text: str, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every text and an end id, in pieces of at most ``capacity``.

    Columns: the key, ``piece`` (from 0), ``start`` (ids of the text before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit). Only texts
    beyond the capacity are cut; then the first piece takes the odd rest. Null
    and empty texts give one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary, ADDED_TOKENS)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, bounds = bpe.encode(texts)
                rows, pieces = [], []
                for doc in range(texts.count):
                    own = np.append(ids[bounds[doc] : bounds[doc + 1]], end_id).astype("<u4")
                    stops = range(len(own) % capacity or capacity, len(own) + 1, capacity) if len(own) > capacity else [len(own)]
                    start = 0
                    for number, stop in enumerate(stops):
                        rows.append(texts.first + doc)
                        pieces.append((number, start, stop - start, own[start:stop].tobytes()))
                        start = stop
                columns = [pa.array(values, kind) for values, kind in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=names)

    names = [key, "piece", "start", "length", "ids"]
    kind = df.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary"
    return df.select(key, text).mapInArrow(cut, schema)


def _fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """The best undominated sets of lengths for ``room``, least waste first.

    Lengths are tried from the longest down, short ones several at a time. A set is dominated if a single
    longer piece could stand for one of its members and still fit.
    """
    present = np.flatnonzero(counts[: room + 1])
    found: dict[tuple[int, ...], int] = {}
    steps = FILLING_STEPS
    stack: list[tuple[tuple[int, ...], int]] = [((), room)]
    while stack and len(found) < FILLINGS and (steps > 0 or not found):
        steps -= 1
        taken, left = stack.pop()
        top = min(left, taken[-1]) if taken else left
        fits = present[1 if len(present) and present[0] == 0 else 0 : np.searchsorted(present, top, side="right")]
        fits = [int(x) for x in fits[::-1][:FILLINGS] if counts[x] > taken.count(x)]
        if not fits:
            found[taken] = left
            continue
        if fits[0] == left:
            found[(*taken, left)] = 0
            continue
        for x in reversed(fits):
            times = max(1, min(int(counts[x]) - taken.count(x), left // x) // 2)
            stack.append((taken + (x,) * times, left - x * times))

    def dominated(taken: tuple[int, ...]) -> bool:
        return any(((present > x) & (present <= x + found[taken])).any() for x in taken)

    order = sorted(found, key=lambda taken: (found[taken], len(taken)))
    return order[:1] + [taken for taken in order[1:] if not dominated(taken)]


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold ``counts[length]`` pieces of each length, as (lengths, repetitions).

    The first descent takes the best fitting set each time. Further branches
    are searched until a packing meets the lower bound or ``SEARCH_NODES`` more
    nodes have been visited; the best one found is returned.
    """
    start = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        start[length] = count
    sizes = np.arange(capacity + 1)
    least = max(-(-int(start @ sizes) // capacity), int(start[capacity // 2 + 1 :].sum()))
    best: list[tuple[tuple[int, ...], int]] = []
    fewest = None
    plan: list[tuple[tuple[int, ...], int]] = []
    stack: list[tuple[np.ndarray, int, list[tuple[int, ...]]]] = []

    def enter(left: np.ndarray, used: int) -> None:
        nonlocal best, fewest
        if not left.any():
            if fewest is None or used < fewest:
                best, fewest = list(plan), used
            stack.append((left, used, []))
        elif fewest is not None and used + -(-int(left @ sizes) // capacity) >= fewest:
            stack.append((left, used, []))
        else:
            longest = int(np.flatnonzero(left)[-1])
            left[longest] -= 1
            fillings = _fillings(left, capacity - longest)
            left[longest] += 1
            stack.append((left, used, [(longest, *rest) for rest in fillings][::-1]))

    enter(start, 0)
    nodes = 0
    while stack and (fewest is None or fewest > least and nodes < SEARCH_NODES):
        left, used, choices = stack[-1]
        if not choices:
            stack.pop()
            if plan and stack:
                plan.pop()
            continue
        nodes += fewest is not None
        lengths = choices.pop()
        members, each = np.unique(lengths, return_counts=True)
        times = int((left[members] // each).min())
        after = left.copy()
        after[members] -= each * times
        plan.append((lengths, times))
        enter(after, used + times)
    return best


def _placements(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """The plan by piece: for (length, number from) the first sequence, offset and pieces per sequence."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.append((length, taken.get(length, 0), sequence, offset, each))
            taken[length] = taken.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return tuple(np.array(column, dtype=np.int64) for column in zip(*sorted(rows))) if rows else ()


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Offsets leave no gap within a sequence. Every other column is kept, but
    existing ones of these two names are replaced. No pieces, no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = _placements(plan_packing(counts, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, first, sequence, offset, each = plan
        wanted = length.to_numpy() * (1 << 48) + number.to_numpy()
        at = np.searchsorted(lengths * (1 << 48) + first, wanted, side="right") - 1
        over = number.to_numpy() - first[at]
        return pd.DataFrame(
            {"sequence_id": sequence[at] + over // each[at], "offset": offset[at] + over % each[at] * lengths[at]}
        )

    numbered = number_within(pieces, "length", "__number").withColumn("__place", place("length", "__number"))
    return numbered.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def pack_documents(df: DataFrame, vocabulary: str) -> DataFrame:
    """Pack the texts of ``df`` (``doc_id``, ``text``) and return one row per piece.

    ``ids_crc32`` is the checksum of a piece's ids, so a writer of sequences
    can verify them.
    """
    pieces = cut_documents(df, "doc_id", "text", vocabulary, CAPACITY, END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CAPACITY)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(load_documents(spark, data_dir), default_vocabulary())
