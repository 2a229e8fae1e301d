"""Byte-level BPE encoding and decoding.

A text is cut by the vocabulary's split pattern, and the bytes of every piece are merged in the
order of the vocabulary's ranks: always the adjacent pair of lowest rank, the leftmost on ties.
A segment tree over the byte positions holds the rank of the pair that starts at each live
position, so the next merge stands at its root and each merge is a few logarithmic updates.
A piece of n bytes takes n log n steps, also when it is a very long run of one character.

Null texts encode to no tokens; null id lists decode to null.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PIECES = 100_000
BULK_BYTES = 64
GROUP_CHARS = 1_000_000
TREE_CELLS = 1 << 17


def vocabulary_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in `folder`, which defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if rank}


def merge_long(raw: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of at least two bytes."""
    n = len(raw)
    width = 1 << (n - 1).bit_length()
    none = (max(ranks.values()) + 1) * n
    after = list(range(1, n + 1))
    before = list(range(-1, n))

    def key(start: int) -> int:
        """Rank and position of the pair that starts here, as one number that sorts by both."""
        middle = after[start]
        rank = ranks.get(raw[start : after[middle]]) if middle < n else None
        return none if rank is None else rank * n + start

    tree = [none] * width + [key(i) for i in range(n)] + [none] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(start: int, value: int) -> None:
        node = start + width
        tree[node] = value
        while node > 1:
            low = min(tree[node], tree[node ^ 1])
            node >>= 1
            if tree[node] == low:
                return
            tree[node] = low

    while tree[1] < none:
        left = tree[1] % n
        right = after[left]
        after[left] = after[right]
        before[after[left]] = left
        put(right, none)
        put(left, key(left))
        if before[left] >= 0:
            put(before[left], key(before[left]))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[raw[start : after[start]]])
        start = after[start]
    return ids


class Merges:
    """Merges the bytes of many short pieces at once, one segment tree for each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end = max(ranks.values()) + 1
        self.bytes = np.array([ranks.get(bytes([i]), self.end) for i in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * (self.end + 1) + right] = rank
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()])

    def pair_keys(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one number that sorts by both; a pair that never merges sorts last."""
        wanted = left * (self.end + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.end) * width + start

    def same_width(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of fewer than `width` bytes, a power of two."""
        count, none = len(pieces), self.end * width
        raw = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in pieces), np.uint8).reshape(count, width)
        length = np.fromiter(map(len, pieces), np.int64, count)
        place = np.arange(width)
        ids = np.where(place < length[:, None], self.bytes[raw], self.end)
        tree = np.full((count, 2 * width), none)
        tree[:, width:-1] = self.pair_keys(ids[:, :-1], ids[:, 1:], place[:-1], width)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(count, level, 2).min(axis=2)
            level //= 2
        after = np.tile(np.minimum(place + 1, width - 1), (count, 1)).ravel()
        before = np.tile(place - 1, (count, 1)).ravel()
        ids, tree, rows = ids.ravel(), tree.ravel(), np.arange(count)
        while len(rows := rows[tree[rows * 2 * width + 1] < none]):
            cells, nodes = rows * width, rows * 2 * width
            merged, left = np.divmod(tree[nodes + 1], width)
            right = after[cells + left]
            beyond = after[cells + right]
            ids[cells + left], ids[cells + right] = merged, -1
            after[cells + left] = beyond
            before[cells + beyond] = left
            previous = before[cells + left]
            first = previous < 0
            previous = np.where(first, left, previous)
            tree[nodes + width + right] = none
            tree[nodes + width + previous] = self.pair_keys(ids[cells + previous], merged, previous, width)
            tree[nodes + width + left] = self.pair_keys(merged, ids[cells + beyond], left, width)
            for changed in (right, previous, left):
                node = changed + width
                while node[0] > 1:
                    node = node >> 1
                    tree[nodes + node] = np.minimum(tree[nodes + 2 * node], tree[nodes + 2 * node + 1])
        live = (ids.reshape(count, width) >= 0) & (place < length[:, None])
        packed = ids.reshape(count, width)[live].astype(np.int32).tobytes()
        ends = np.cumsum([0, *live.sum(axis=1)]) * 4
        return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def encode(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of every piece."""
        found, by_width = {}, {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                found[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) >= BULK_BYTES:
                found[piece] = np.array(merge_long(raw, self.ranks), np.int32).tobytes()
            else:
                by_width.setdefault(1 << len(raw).bit_length(), []).append((piece, raw))
        for width, same in by_width.items():
            size = max(1, TREE_CELLS // (2 * width))
            for i in range(0, len(same), size):
                names, raws = zip(*same[i : i + size], strict=True)
                found.update(zip(names, self.same_width(list(raws), width), strict=True))
        return found


class Encoder:
    """Encodes texts by a vocabulary's ranks and split pattern; keeps the ids of pieces for the next texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merges = Merges(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def packed(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers; new pieces of about GROUP_CHARS characters are merged at a time."""
        packed, group, chars = [], [], 0
        for text in [*texts, None]:
            if text is None or chars > GROUP_CHARS:
                packed += self.group(group)
                group, chars = [], 0
            if text is not None:
                group.append(text)
                chars += len(text)
        return packed

    def group(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        cut = [self.split(text) for text in texts]
        self.known.update(self.merges.encode(set().union(*cut).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed([text])[0], np.int32).tolist()


def token_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def decode_lists(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of token ids."""
    starts = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())]
    found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), tokens.take(ids.flatten()), mask=ids.is_null())
    return pc.binary_join(found, b"")


_loaded: dict[int, Encoder] = {}


def _encoder(lines: bytes) -> Encoder:
    """The encoder of these ranks, built once in each worker process."""
    if hash(lines) not in _loaded:
        _loaded.clear()
        _loaded[hash(lines)] = Encoder(parse_ranks(lines))
    return _loaded[hash(lines)]


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_column(spark: SparkSession, text: str | Column, path: str) -> Column:
    """Token ids of a text column as an array of integers, by the rank file at `path`."""
    lines = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lines.value)
        for texts in batches:
            packed = encoder.packed([x or "" for x in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return encode(text)


def decode_column(spark: SparkSession, ids: str | Column, path: str) -> Column:
    """The bytes that an array of token ids stands for."""
    lines = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_table(parse_ranks(lines.value))
        for lists in batches:
            yield decode_lists(lists, tokens)

    return decode(ids)
