"""Find benchmark items inside training documents by size-partitioned MinHash.

Items are put into size classes, each class holding sizes up to twice the
smallest. For a class, documents are cut into overlapping passages of twice the
class's largest size, so that an item of that class lies whole within one
passage and makes up a fair share of it, however long the document is. Passages
and items that agree in any of ``PERMUTATIONS`` minimum hashes are candidates;
the exact share of the item's shingles in the whole document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shingles import distinct_per_text, mix, shingle_hashes, text_slices, word_hashes

#: A whole item that keeps 80 % of its shingles agrees with its passage in one of these but for a chance of 1 in 10**6.
PERMUTATIONS = 72
ITEM_BLOCK = 50_000
#: Text of a block of items, which goes to every task, unless a single item is longer.
ITEM_BYTES = 32_000_000
_FILTER_BITS = 24
_SALTS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64)


class SizeClass(NamedTuple):
    """Items of similar size and, for each permutation, their minimum hashes in order with the items they belong to."""

    largest: int
    minima: list[np.ndarray]
    owners: list[np.ndarray]


class ItemIndex:
    """A block of benchmark items: distinct shingles by item, and size classes to search them by."""

    def __init__(self, ids: list[int], texts: list[str | None], size: int):
        self.ids, self.size = ids, size
        words, offsets = word_hashes(pa.array([t or "" for t in texts], pa.large_string()))
        shingles, offsets = distinct_per_text(*shingle_hashes(words, offsets, size))
        self.shingles = [shingles[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        self.held = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.held[shingles >> np.uint64(64 - _FILTER_BITS)] = True
        self.all = np.unique(shingles)
        lengths = np.diff(offsets)
        self.classes = []
        for level in np.unique(np.ceil(np.log2(np.maximum(lengths[lengths > 0], 1)))):
            members = np.flatnonzero((lengths > 2 ** (level - 1)) & (lengths <= 2 ** level))
            minima, owners = [], []
            for salt in _SALTS:
                own = np.array([mix(self.shingles[m] ^ salt).min() for m in members], np.uint64)
                order = np.argsort(own)
                minima.append(own[order])
                owners.append(members[order])
            self.classes.append(SizeClass(int(2 ** level), minima, owners))

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a minimum hash with a passage of a document, given its shingles in order."""
        found: set[int] = set()
        for largest, minima, owners in self.classes:
            starts = np.arange(0, max(len(shingles) - largest, 1), largest)
            for salt, own, members in zip(_SALTS, minima, owners):
                halves = np.minimum.reduceat(mix(shingles ^ salt), np.arange(0, len(shingles), largest))
                passages = np.minimum(halves[:len(starts)], np.append(halves, halves[-1:])[1:len(starts) + 1])
                left, right = np.searchsorted(own, passages), np.searchsorted(own, passages, side="right")
                for a, b in zip(left[right > left], right[right > left]):
                    found.update(members[a:b].tolist())
        return found

    def search(self, shingles: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """(item id, shared shingles, share of the item) of all items of which a document holds enough."""
        likely = shingles[self.held[shingles >> np.uint64(64 - _FILTER_BITS)]]
        if not len(likely) or not np.isin(likely, self.all).any():
            return  # a document without any item's shingle
        for item in sorted(self.candidates(shingles)):
            shared = int(np.isin(self.shingles[item], shingles).sum())
            if shared >= threshold * len(self.shingles[item]):
                yield self.ids[item], shared, shared / len(self.shingles[item])


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, threshold: float = 0.8,
               item_block: int = ITEM_BLOCK, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc_id, item_id, n_shared, containment`` of every benchmark item that a document holds.

    An item is held if ``threshold`` or more of its distinct shingles (runs of
    ``size`` words, A-Z folded) are in the document. An item or document with fewer
    words is a single shingle, so such an item only matches an equal text. Null and
    empty texts match nothing, equal results are given once. Items are searched for
    in blocks of ``item_block`` items or about ``item_bytes`` of text, each of which goes to
    all tasks; the documents are read once for each block and never shuffled.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", F.col("text").cast("string"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, n_shared long, containment double"
    found, block, held = None, [], 0

    def search(index) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in text_slices(batch.column(1)):
                    shingles, offsets = shingle_hashes(*word_hashes(texts), shared.value.size)
                    hits = [(row, *hit) for row in range(len(texts))
                            for hit in shared.value.search(shingles[offsets[row]:offsets[row + 1]], threshold)]
                    if hits:
                        rows, ids, counts, shares = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(start, len(texts)).take(pa.array(rows)), pa.array(ids, pa.int64()),
                             pa.array(counts, pa.int64()), pa.array(shares, pa.float64())],
                            names=["doc_id", "item_id", "n_shared", "containment"])

        return source.mapInArrow(leaks, schema)

    for item in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        block.append(item)
        held += len((item["text"] or "").encode())
        if len(block) == item_block or held >= item_bytes:
            part = search(ItemIndex(*map(list, zip(*block)), size))
            found, block, held = (part if found is None else found.unionAll(part)), [], 0
    if block:
        part = search(ItemIndex(*map(list, zip(*block)), size))
        found = part if found is None else found.unionAll(part)
    return spark.createDataFrame([], schema) if found is None else found.distinct()


def drop_leaking_documents(docs: DataFrame, items: DataFrame, **search) -> DataFrame:
    """The documents that hold no benchmark item; columns, null ids and repeated rows stay."""
    leaks = find_leaks(docs, items, **search).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leaking")), "left_anti")
