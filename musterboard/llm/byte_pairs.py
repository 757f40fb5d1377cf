"""Byte-level byte-pair encoding and decoding with a file of token ranks.

A text is split by the vocabulary's pattern. Most pieces are whole tokens: a
minimal perfect hash finds them with one probe and one comparison. The others
start as linked single bytes, and a heap gives the pair with the lowest rank
that is to be merged next.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterboard.llm.common import with_binary_columns

# Contractions, letters, digits and other signs with a space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Places n keys in n cells without collision, by one displacement for each small bucket of keys."""

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), len(keys) // 3 + 1
        groups: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h, i))
        self.shift, self.item, taken = [0] * self.buckets, [0] * self.n, bytearray(self.n)
        for bucket, group in sorted(groups.items(), key=lambda x: -len(x[1])):
            shift = 0
            while True:
                cells = {self._cell(h, shift) for h, _ in group}
                if len(cells) == len(group) and not any(taken[c] for c in cells):
                    break
                shift += 1
            self.shift[bucket] = shift
            for h, i in group:
                taken[cell := self._cell(h, shift)] = 1
                self.item[cell] = i

    def _cell(self, h: int, shift: int) -> int:
        return ((h >> 20) ^ (shift * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFF)) * 0xD6E8FEB86659FD93 % 0xFFFFFFFFFFFFFFC5 % self.n

    def find(self, key: bytes) -> int:
        """The index of ``key`` if it is one of the keys; any other index if not."""
        h = xxhash.xxh3_64_intdigest(key)
        return self.item[self._cell(h, self.shift[h % self.buckets])]


class BytePairs(dict):
    """Maps a piece of text to its ids as little-endian 32-bit integers, and remembers it.

    The memory holds at most ``known`` pieces; ``trim`` empties it beyond.
    """

    def __init__(self, ranks_text: bytes, known: int = 500_000):
        super().__init__()
        pairs = [(base64.b64decode(a), int(b)) for a, b in map(bytes.split, ranks_text.splitlines()) if a]
        self.known, self.tokens = known, [x for x, _ in pairs]
        self.ranks = [r for _, r in pairs]
        self.place = PerfectHash(self.tokens)
        self.text_of = dict(zip(self.ranks, self.tokens))
        self.byte = [self._whole(bytes([b])) for b in range(256)]
        self.merged = {}  # (left id, right id) -> id of both together
        for token, rank in pairs:
            for i in range(1, len(token)):
                a, b = self._whole(token[:i]), self._whole(token[i:])
                if a is not None and b is not None:
                    self.merged[a << 32 | b] = rank

    def _whole(self, piece: bytes) -> int | None:
        i = self.place.find(piece)
        return self.ranks[i] if self.tokens[i] == piece else None

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self._whole(raw)
        ids = self._merge(raw) if whole is None else [whole]
        self[piece] = out = np.array(ids, "<u4").tobytes()
        return out

    def trim(self) -> None:
        if len(self) > self.known:
            self.clear()

    def _merge(self, raw: bytes) -> list[int]:
        ids, n, merged = [self.byte[b] for b in raw], len(raw), self.merged.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := merged(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or merged(ids[i] << 32 | ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if (k := after[i]) < n:
                before[k] = i
                if (next_rank := merged(rank << 32 | ids[k])) is not None:
                    heappush(heap, (next_rank, i))
            if (k := before[i]) >= 0 and (next_rank := merged(ids[k] << 32 | rank)) is not None:
                heappush(heap, (next_rank, k))
        return [x for x in ids if x >= 0]


@lru_cache(maxsize=1)
def _codec(ranks_text: bytes) -> BytePairs:
    """The codec of this Python worker, kept from task to task."""
    return BytePairs(ranks_text)


def ranks_content(path: str | None = None) -> bytes:
    """A rank file's content; by default the 50k one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_text(docs: DataFrame, ranks: str | None = None, column: str = "text", to: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of ``column`` as little-endian 32-bit integers in the binary column ``to``.

    With ``decoded``, a column of that name gets the bytes that the ids stand
    for, as ``decode_ids`` would give them, without a second pass. Null and
    empty text give no ids. All rows and other columns stay as they are;
    columns already named ``to`` or ``decoded`` are replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks_content(ranks))

    def ids(texts):
        codec, split = _codec(content.value), regex.compile(SPLIT).findall
        coded = [b"".join(map(codec.__getitem__, split(t or ""))) for t in texts]
        codec.trim()
        return [coded, _decoded(coded, codec.text_of)] if decoded else [coded]

    return with_binary_columns(docs, column, [to, decoded] if decoded else [to], ids)


def decode_ids(docs: DataFrame, ranks: str | None = None, column: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``column`` stand for in the binary column ``to``; null gives none."""
    content = docs.sparkSession.sparkContext.broadcast(ranks_content(ranks))
    return with_binary_columns(docs, column, [to], lambda packed: [_decoded(packed, _tokens(content.value))])


def _decoded(packed: list[bytes | None], tokens: dict[int, bytes]) -> list[bytes]:
    return [b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in packed]


@lru_cache(maxsize=1)
def _tokens(ranks_text: bytes) -> dict[int, bytes]:
    return {int(b): base64.b64decode(a) for a, b in map(bytes.split, ranks_text.splitlines()) if a}


def n_ids(column: str = "ids"):
    return (F.octet_length(column) / 4).cast("long")
