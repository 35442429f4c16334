"""Byte-level BPE encoding and decoding with a public vocabulary of ranks."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from tripmart.llm.arrays import ranges

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(2**62)


class Vocabulary:
    """Ranks of byte strings, and of the pairs of tokens that merge into one."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.tokens: list[bytes] = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.byte_pairs = self.merged(np.repeat(self.single, 256), np.tile(self.single, 256))
        self.bytes = joined([t for t in self.tokens])
        self.digits = joined([b"%d," % i for i in range(len(self.tokens))])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, NONE if they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE)


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte strings end to end, with their starts and lengths."""
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(size) - size, size


def spelled(ids: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> bytes:
    """The table's byte strings of ``ids``, end to end."""
    data, start, size = table
    return data[ranges(start[ids], size[ids])].tobytes()


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces of at most ``width`` bytes (a power of two) and the number of tokens of each.

    Each piece has a segment tree over its byte positions. A leaf holds the
    rank of merging the token that starts there with the next one, together with its position,
    so the root is the leftmost of the lowest ranks. A merge changes three leaves and
    the nodes above them. All pieces take their next merge at the same time.
    """
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.zeros((len(pieces), width + 1), np.int64)
    data[np.repeat(np.arange(len(pieces)), size), ranges(np.zeros(len(pieces), np.int64), size)] = np.frombuffer(b"".join(pieces), np.uint8)
    place = np.arange(width)
    token = vocabulary.single[data]
    after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
    before = np.tile(np.arange(-1, width), (len(pieces), 1))
    tree = np.full((len(pieces), 2 * width), NONE)
    rank = vocabulary.byte_pairs[data[:, :-1] * 256 + data[:, 1:]]
    tree[:, width:] = np.where((rank < NONE) & (place + 1 < size[:, None]), rank * width + place, NONE)
    for level in range(width.bit_length() - 2, -1, -1):
        nodes = np.arange(1 << level, 2 << level)
        tree[:, nodes] = np.minimum(tree[:, 2 * nodes], tree[:, 2 * nodes + 1])
    live = place < size[:, None]
    row = np.flatnonzero(tree[:, 1] < NONE)
    while len(row):
        best = tree[row, 1]
        here = best % width
        gone = after[row, here]
        following, previous = after[row, gone], before[row, here]
        token[row, here] = best // width
        live[row, gone] = False
        after[row, here] = following
        before[row, np.minimum(following, width)] = here
        rank = np.where(following < size[row], vocabulary.merged(token[row, here], token[row, np.minimum(following, width)]), NONE)
        tree[row, width + here] = np.where(rank < NONE, rank * width + here, NONE)
        tree[row, width + gone] = NONE
        left = np.maximum(previous, 0)
        rank = np.where(previous >= 0, vocabulary.merged(token[row, left], token[row, here]), NONE)
        tree[row, width + left] = np.where(previous >= 0, np.where(rank < NONE, rank * width + left, NONE), tree[row, width + left])
        for leaf in (gone, here, left):
            node = (leaf + width) >> 1
            while node[0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node = node >> 1
        row = row[tree[row, 1] < NONE]
    return token[:, :width][live], live.sum(axis=1)


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes], cells: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all pieces in one array, and where each piece's begin and how many they are.

    A piece with a rank of its own is that token; the others are merged.
    """
    own = np.fromiter((vocabulary.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
    start, count, flat = np.arange(len(pieces)), np.ones(len(pieces), np.int64), [own]
    long = np.fromiter(map(len, pieces), np.int64, len(pieces))
    rest = np.flatnonzero(own < 0)
    rest = rest[np.argsort(long[rest], kind="stable")]
    at, total = 0, len(own)
    while at < len(rest):
        width = max(2, 1 << (int(long[rest[at]]) - 1).bit_length())
        end = min(int(np.searchsorted(long[rest], width, "right")), at + max(1, cells // width))
        part = rest[at:end]
        ids, many = merge_pieces(vocabulary, [pieces[i] for i in part.tolist()], width)
        start[part], count[part] = total + np.cumsum(many) - many, many
        flat.append(ids)
        at, total = end, total + len(ids)
    return np.concatenate(flat), start, count


class _Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> Iterator[np.ndarray]:
    """Token ids of each text; every distinct piece of the texts is merged once."""
    split, numbers = regex.compile(PATTERN).findall, _Numbered()
    used = [np.fromiter(map(numbers.__getitem__, split(text or "")), np.int64) for text in texts]
    ids, start, count = encode_pieces(vocabulary, [p.encode() for p in numbers])
    for own in used:
        yield ids[ranges(start[own], count[own])]


def _by_size(column: pa.Array, limit: int = 1 << 23) -> Iterator[tuple[int, list[str | None]]]:
    """Stretches of rows with about ``limit`` bytes of text."""
    total = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + limit, "right")))
        yield at, column.slice(at, end - at).to_pylist()
        at = end


def encode(docs: DataFrame, lines: bytes) -> DataFrame:
    """Token ids of every text, as doc_id and ids (the ids as little-endian 32-bit integers).

    ``lines`` is the content of a rank file. Pieces of the split pattern are
    encoded separately, without special tokens. A null text is empty; rows keep
    their doc_id, null or repeated, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for batch in batches:
            for first, texts in _by_size(batch["text"]):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "ids": pa.array([x.astype("<i4").tobytes() for x in encode_texts(known, texts)], pa.binary())})

    shared = docs.sparkSession.sparkContext.broadcast(lines)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, lines: bytes) -> DataFrame:
    """The bytes that ids stand for: doc_id, ids, n_tokens, id_list (decimal, joined by commas) and decoded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(x.as_py() or b"", "<i4") for x in part["ids"]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "ids": part["ids"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "id_list": pa.array([spelled(x, known.digits)[:-1] for x in ids], pa.binary()).cast(pa.string()),
                    "decoded": pa.array([spelled(x, known.bytes) for x in ids], pa.binary())})

    shared = encoded.sparkSession.sparkContext.broadcast(lines)
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, n_tokens long, id_list string, decoded binary")
