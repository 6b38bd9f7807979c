"""Token ids of whole text batches from a byte-level BPE vocabulary.

Text repeats its words, so a batch is cut at the blanks where the vocabulary's
split pattern always cuts too. Each distinct piece is encoded once and its ids
are reused. The ids equal those of encoding the text in one go.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from tessera.llm.words import TextSlice, hash_spans

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLOTS = 1 << 20
POOLED_IDS = 1 << 22
LONG_PIECE = 50_000


class BpeEncoder:
    """Encodes text slices with the ranks file at ``path`` (base64 token, rank).

    ``added`` are tokens beside the ranks and their ids. Where a text holds one, it
    is one id, and the text before and after it is encoded apart.
    """

    def __init__(self, path: str, added: tuple[tuple[str, int], ...] = ()):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._added = dict(added)
        self._find_added = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))).encode())
        self._bytes = np.zeros(max([*ranks.values(), *self._added.values()]) + 1, dtype=np.int64)
        self.broken = np.zeros(len(self._bytes), dtype=bool)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)
            self.broken[rank] = "\ufffd" in token.decode(errors="replace")
        self._forget()

    def _forget(self) -> None:
        """Empty the table of known pieces: a slot holds a piece's hash and its ids' place in the pool."""
        self._tag = np.zeros(SLOTS, dtype=np.uint64)
        self._begin = np.zeros(SLOTS, dtype=np.int64)
        self._length = np.zeros(SLOTS, dtype=np.int32)
        self._pool = np.zeros(POOLED_IDS, dtype=np.uint32)
        self._used = 0

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start."""
        data = texts.data
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(texts.count + 1, dtype=np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[texts.offsets] = cut[_safe_cuts(data)] = True
        for found in self._find_added.finditer(data) if self._added else ():
            if texts.offsets[np.searchsorted(texts.offsets, found.start(), side="right")] >= found.end():
                cut[[found.start(), found.end()]] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, ends)
        slot = (hashes % np.uint64(SLOTS)).astype(np.int64)
        begin, length = self._begin[slot], self._length[slot].astype(np.int64)
        unknown = np.flatnonzero(self._tag[slot] != hashes)
        pool = self._pool
        if len(unknown):
            new, first, inverse = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            ids, lengths = self._encode_pieces(data, starts[unknown[first]], ends[unknown[first]])
            place = np.cumsum(lengths) - lengths
            if self._used + len(ids) <= POOLED_IDS:
                place += self._used
                pool[self._used : self._used + len(ids)] = ids
                at = slot[unknown[first]]
                self._tag[at], self._begin[at], self._length[at] = new, place, lengths
                self._used += len(ids)
            else:
                place += POOLED_IDS
                pool = np.concatenate([pool, ids])
                self._forget()
            begin[unknown] = place[inverse]
            length[unknown] = lengths[inverse]
        stop = np.cumsum(length)
        ids = pool[np.repeat(begin - stop + length, length) + np.arange(stop[-1])]
        return ids, np.append(0, stop)[np.searchsorted(starts, texts.offsets)]

    def _encode_odd(self, text: str) -> list[int]:
        """Encode a piece that may be an added token, or one very long run, which the encoder's own pattern can't match."""
        if text in self._added:
            return [self._added[text]]
        if len(text) < LONG_PIECE:
            return self._bpe.encode_ordinary(text)
        parts = regex.findall(SPLIT_PATTERN, text)
        return [i for part in parts for i in self._bpe._encode_single_piece(part)]

    def _encode_pieces(self, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces one after the other, and how many each has."""
        plain = (data[starts] == 32) & _visible_end(data, ends) & (ends - starts > 1)
        lengths = np.zeros(len(starts), dtype=np.int64)
        joined = np.flatnonzero(plain)
        sizes = (ends - starts)[joined]
        taken = data[np.repeat(starts[joined] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        got = np.array(self._bpe.encode_ordinary(taken.tobytes().decode()), dtype=np.uint32)
        upto = np.searchsorted(np.cumsum(self._bytes[got]), np.cumsum(sizes), side="right")
        lengths[joined] = np.diff(np.append(0, upto))
        odd = {}
        for i in np.flatnonzero(~plain):
            odd[i] = self._encode_odd(data[starts[i] : ends[i]].tobytes().decode())
            lengths[i] = len(odd[i])
        out = np.empty(int(lengths.sum()), dtype=np.uint32)
        where = np.repeat(plain, lengths)
        out[where] = got
        out[~where] = [i for part in odd.values() for i in part]
        return out, lengths


def _visible_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each place is surely no white space."""
    last = data[ends - 1]
    lead = data[np.maximum(ends - 2, 0)]
    return ((last > 32) & (last < 127)) | ((last >= 128) & (lead >= 0xC3) & (lead <= 0xDF))


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Blanks between two characters that are surely no white space.

    Unicode white space beyond ASCII starts with C2, E1, E2 or E3, so a blank
    beside such a byte stays inside its piece.
    """
    at = np.flatnonzero(data[:-1] == 32)
    at = at[at > 0]
    after = data[at + 1]
    clear = ((after > 32) & (after < 127)) | ((after >= 0xC3) & (after != 0xE1) & (after != 0xE2) & (after != 0xE3))
    return at[clear & _visible_end(data, at)]


@lru_cache(maxsize=2)
def encoder(path: str, added: tuple[tuple[str, int], ...] = ()) -> BpeEncoder:
    """One encoder per worker process and vocabulary, so its pieces serve later tasks."""
    return BpeEncoder(path, added)
