"""Group near-duplicate documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tripmart.llm.arrays import U, ranges, text_chunks, words
from tripmart.llm.components import connected_components
from tripmart.llm.storage import stored

FANOUT = 8


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """SimHash of each text: doc_id, fingerprint (long, the 64 bits as they are).

    A-Z are lower-cased; shingles are ``shingle`` words joined by one space,
    repeats included, or all words if there are fewer. A bit is set if it is in over half of
    the shingles' XXH64 values. A text without words, or null, gets zero.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                start, end, row = words(data, offsets)
                rows = len(offsets) - 1
                long = end - start + 1
                joined = np.append(lower[data], np.uint8(32))[ranges(start, long)]
                right = np.cumsum(long) - 1
                joined[right] = 32
                left, joined = right - long + 1, joined.tobytes()
                size = np.bincount(row, minlength=rows)
                begin, many = np.cumsum(size) - size, np.where(size > 0, np.maximum(size - shingle + 1, 1), 0)
                a = ranges(begin, many)
                b = a + np.repeat(np.minimum(size, shingle), many) - 1
                hashes = np.fromiter((digest(joined[i:j], seed) for i, j in zip(left[a].tolist(), right[b].tolist())), U, len(a))
                result = np.zeros(rows, U)
                at = np.concatenate([[0], np.cumsum(many)])
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                for i in np.flatnonzero(many).tolist():
                    ones = bits[at[i]:at[i + 1]].sum(axis=0, dtype=np.int64)
                    result[i] = np.packbits(2 * ones > many[i], bitorder="little").view(U)[0]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(first, rows), "fingerprint": result.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> U(shift))
    return values


class GrayIndex:
    """Fingerprints in Gray order under a tree of shared bits, one tree for each group.

    A node covers neighbours in that order. It keeps the bits that all of them
    share and that no node above it has yet, so a search adds up differences on
    the way down and leaves a node as soon as they exceed the limit.
    """

    def __init__(self, group: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), group))
        self.group, self.values = group[order], values[order]
        all_ones = U(2**64 - 1)
        shared, pattern = np.full(len(values), all_ones), self.values
        first, group = np.arange(len(values)), self.group
        levels = [(shared, pattern, first, np.zeros(len(values), np.int64))]
        while len(group) and np.any(group[1:] == group[:-1]):
            opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            place = np.arange(len(group)) - np.repeat(opens, np.diff(np.append(opens, len(group))))
            cuts = np.flatnonzero(place % FANOUT == 0)
            both = np.bitwise_and.reduceat(shared, cuts)
            differ = np.bitwise_or.reduceat(pattern & shared, cuts) ^ np.bitwise_and.reduceat(pattern | ~shared, cuts)
            shared = both & ~differ
            pattern, first, group = pattern[cuts], first[cuts], group[cuts]
            levels.append((shared, pattern, first, cuts))
        self.levels = levels[::-1]
        self.roots = group

    def links(self, limit: int, block: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions that connect all fingerprints of a group within ``limit`` bits.

        A node whose members must all lie within the limit is linked by its
        first member and not entered; its members are linked to that one by their own searches.
        """
        for at in range(0, len(self.values), block):
            query = np.arange(at, min(at + block, len(self.values)))
            node = np.searchsorted(self.roots, self.group[query])
            above, bits = np.zeros(len(query), U), np.zeros(len(query), np.int64)
            for depth, (shared, pattern, first, cuts) in enumerate(self.levels):
                own = shared[node] & ~above
                bits = bits + np.bitwise_count((self.values[query] ^ pattern[node]) & own)
                # Only earlier members count, so that each pair is met once.
                near = (bits <= limit) & (first[node] <= query)
                query, node, bits = query[near], node[near], bits[near]
                above = shared[node]
                sure = bits + 64 - np.bitwise_count(above) <= limit
                if sure.any():
                    yield query[sure], first[node[sure]]
                    query, node, bits, above = query[~sure], node[~sure], bits[~sure], above[~sure]
                if depth + 1 < len(self.levels):
                    below = len(self.levels[depth + 1][0])
                    count = np.diff(np.append(cuts, below))[node]
                    node = ranges(cuts[node], count)
                    query, bits, above = (np.repeat(x, count) for x in (query, bits, above))


def spanning_roots(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each position is connected to."""
    root = np.arange(size)
    for a, b in links:
        while True:
            least = np.minimum(root[a], root[b])
            if np.array_equal(least, root[a]) and np.array_equal(least, root[b]):
                break
            for side in (root[a], root[b], a, b):
                np.minimum.at(root, side, least)
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """The group of each document under links of at most ``max_bits`` differing bits.

    Equal fingerprints are one node. Two that differ in few bits agree in
    ``blocks - max_bits`` of their blocks at least, so each distinct one is sent to one
    place for every choice of so many blocks, and searched there in a Gray-order index.
    Each place returns a spanning set of links, not all pairs, and components are
    joined over all places.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that links reach. Texts without words have fingerprint zero and are
    linked like any other. Repeated rows stay; rows without doc_id don't name a group,
    and get a null component_id if their fingerprint has no doc_id at all.
    """
    signed = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    cuts = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(((1 << int(cuts[b + 1])) - (1 << int(cuts[b]))) for b in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed_long = lambda m: m - 2**64 if m >= 2**63 else m
    places = nodes.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(signed_long(m)).cast("long")) for m in masks))).alias("choice", "part"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        choice, part, value = (table[c].to_numpy() for c in ("choice", "part", "fingerprint"))
        group = np.unique(np.rec.fromarrays([choice, part]), return_inverse=True)[1] if len(value) else choice
        size = np.bincount(group)
        several = size[group] > 1
        index = GrayIndex(group[several], value[several].view(U))
        root = spanning_roots(len(index.values), index.links(max_bits))
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_pydict({"a": index.values[moved].view(np.int64), "b": index.values[root[moved]].view(np.int64)})

    links = places.repartition("choice", "part").mapInArrow(link, "a long, b long")
    roots = connected_components(links)
    known = nodes.join(roots, nodes.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    # Stored, so that Spark can split the join for a very large component.
    component = stored(known.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    named = known.join(component, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
