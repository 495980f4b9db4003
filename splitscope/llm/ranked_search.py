"""Rank documents for a set of queries by shared terms, reading postings in order of impact.

The index is a table of postings (document and number of occurrences), a row
for each term of a shard, which is a few thousand documents. The rows of the
queries' terms are gathered by shard, where a query is answered without random
access: its terms' postings are read from the highest impact down, a block at a
time. A document's score then lies between the sum of what was read for it and
that sum plus the last impact read of every list in which it hasn't turned up.
Reading goes on until every document that can still reach the best ``k`` has a
final score, ties included. The shards' results are ranked together, so neither
postings nor scores of all documents meet in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.shingles import list_column, text_slices, word_hashes
from splitscope.session import work_path

SHARD_BYTES = 8_000_000
BLOCK = 256  # postings of a list read at first; each later block is four times as large
QUERY_TERMS = 500_000  # of the queries that are searched for at once, which every task holds
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of whole texts: a row for each term of a shard; null texts have no terms.

    Columns: ``shard``, ``term`` (hashed), and its postings ``places`` (of documents in the
    shard) and ``counts``. One row of each shard has no term, but its documents' ``doc_ids``
    and, as ``counts``, their terms with repeats. No row grows with the shard's postings,
    so neither does what Spark's Parquet reader and writer hold at once.
    """
    source = docs.select("doc_id", F.col("text").cast("string"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in text_slices(batch.column(1), SHARD_BYTES):
                hashes, lengths = [], []
                for _, part in text_slices(texts):
                    words, offsets = word_hashes(part, separators=_BETWEEN)
                    hashes.append(words)
                    lengths.append(np.diff(offsets))
                lengths = np.concatenate(lengths)
                words = np.concatenate(hashes)
                order = np.argsort(words, kind="stable")  # keeps a term's documents together
                words, places = words[order], np.repeat(np.arange(len(texts)), lengths)[order]
                new_term = np.diff(words, prepend=~words[:1]) != 0
                heads = np.flatnonzero(new_term | (np.diff(places, prepend=-1) != 0))
                starts = np.flatnonzero(new_term[heads])
                ends = np.append(starts, len(heads))
                terms = pa.array(words[heads[starts]].view(np.int64))
                ids = pa.array([0] + [len(texts)] * (len(terms) + 1), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(terms) + 1, shard)), pa.concat_arrays([pa.nulls(1, pa.int64()), terms]),
                     pa.ListArray.from_arrays(ids, batch.column(0).slice(at, len(texts))),
                     list_column(places[heads], np.append(0, ends), pa.int32()),
                     list_column(np.concatenate([lengths, np.diff(np.append(heads, len(words)))]), np.append(0, len(texts) + ends), pa.int32())],
                    names=["shard", "term", "doc_ids", "places", "counts"])
                shard += 1

    path = work_path(docs.sparkSession, "search-index")
    source.mapInArrow(shards, f"shard long, term long, doc_ids array<{source.schema['doc_id'].dataType.simpleString()}>, places array<int>, "
                              "counts array<int>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def resolve_best(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the best ``k``, ties of the last included, and their final scores.

    ``lists`` hold the places of documents and the positive impacts of each term, highest first.
    """
    lower = np.zeros(documents, np.int64)
    seen = np.zeros((len(lists), documents), bool)
    done, block = 0, BLOCK
    while True:
        last = np.zeros(len(lists), np.int64)  # what an unread posting can add at most
        for row, (places, impacts) in enumerate(lists):
            read = places[done:done + block]
            lower[read] += impacts[done:done + block]
            seen[row, read] = True
            if done + block < len(places):
                last[row] = impacts[done + block - 1]
        open_lists = np.flatnonzero(last)
        missing = last[open_lists] @ ~seen[open_lists] if len(open_lists) else np.zeros(documents, np.int64)
        least = np.partition(lower, documents - k)[documents - k] if documents > k else 0
        best = np.flatnonzero((lower + missing >= max(least, 1)))
        if not missing[best].any():
            return best, lower[best]
        done, block = done + block, 4 * block


class Queries(NamedTuple):
    """A block of queries with their terms' weights, and what impacts depend on."""

    ids: list[int | None]
    rows: list[np.ndarray]  # of each query's terms in ``terms``
    terms: np.ndarray
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def search(self, shard: pa.Table, k: int) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
        """(query, places of documents, scores) of one shard, given its documents and the postings of the queries' terms."""
        lengths = shard.filter(pc.field("term").is_null())["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        slack = 50 + 50 * lengths * self.n_docs // max(self.n_terms, 1)
        held = shard.filter(pc.field("term").is_valid())
        rows = np.searchsorted(self.terms, held["term"].to_numpy().view(np.uint64))
        places, times = (held[c].combine_chunks().flatten().to_numpy() for c in ("places", "counts"))
        times = times.astype(np.int64)
        sizes = pc.list_value_length(held["places"]).to_numpy()
        impacts = np.repeat(self.weights[rows], sizes) * (1_000_000_000 * times // (1000 * times + 20 * slack[places]))
        order = np.lexsort((-impacts, np.repeat(np.arange(len(rows)), sizes)))
        ends = np.cumsum(sizes)
        lists = {row: (places[order[end - size:end]], impacts[order[end - size:end]])
                 for row, size, end in zip(rows.tolist(), sizes, ends) if self.weights[row]}
        for query, terms in zip(self.ids, self.rows):
            found = [lists[r] for r in terms.tolist() if r in lists]
            if found:
                yield query, *resolve_best(found, len(lengths), k)


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Ids and distinct terms of the queries, in blocks of about ``QUERY_TERMS`` terms."""
    ids, terms, total = [], [], 0
    merged = queries.groupBy(F.col("item_id").cast("long")).agg(F.concat_ws("\n", F.collect_list("text")))
    for query, text in merged.toLocalIterator():
        ids.append(query)
        terms.append(np.unique(word_hashes(pa.array([text], pa.large_string()), separators=_BETWEEN)[0]))
        total += len(terms[-1])
        if total >= QUERY_TERMS:
            yield ids, terms
            ids, terms, total = [], [], 0
    if ids:
        yield ids, terms


def document_counts(index: DataFrame, terms: DataFrame) -> dict[int, int]:
    """How many documents hold each of some terms."""
    rows = index.join(F.broadcast(terms), "term").groupBy("term").agg(F.sum(F.size("places")))
    return dict(map(tuple, rows.toLocalIterator()))


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query (``item_id, text``) with a score above 0.

    A term is a run of letters and digits, A-Z folded, and counts once in a query.
    Its weight w is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents with
    terms, df of them with this one. It adds w * (10**9 tf div (1000 tf + 20 m)) to a
    document that holds it tf times; m is 50 for an empty document and 100 for one of
    average length. Equal scores are ranked by ``doc_id``, those without one last.
    Queries that share an id count as one; null and empty ones find nothing.
    Repeated documents are ranked one by one. Other columns are left out.
    """
    spark, found = docs.sparkSession, None
    index = build_index(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"item_id long, doc_id {kind}, score long"
    n_docs, n_terms = index.where("term IS NULL").select(
        F.size(F.filter("counts", lambda n: n > 0)).alias("docs"), F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms")
    ).agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def answers(block: Queries, wanted: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def read(shard: pa.Table) -> pa.Table:
            ids = shard["doc_ids"].combine_chunks().flatten()
            empty = (np.zeros(0, np.int64), np.zeros(0, np.int64))
            queries, places, scores = zip((None, *empty), *shared.value.search(shard, k))
            owners = pa.array(queries, pa.int64()).take(pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places])))
            return pa.table([owners, ids.take(pa.array(np.concatenate(places))), pa.array(np.concatenate(scores))],
                            names=["item_id", "doc_id", "score"])

        known = index.join(F.broadcast(wanted.withColumn("wanted", F.lit(True))), "term", "left")
        return known.where("wanted OR term IS NULL").drop("wanted").groupBy("shard").applyInArrow(read, schema)

    for ids, terms in _query_blocks(queries):
        every = np.unique(np.concatenate(terms))
        wanted = spark.createDataFrame(pa.table({"term": every.view(np.int64)}))
        held = document_counts(index, wanted)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(int(t), 0) + 1))) for t in every.view(np.int64)], np.int64)
        part = answers(Queries(ids, [np.searchsorted(every, t) for t in terms], every, weights, n_docs, n_terms), wanted)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = spark.createDataFrame([], schema)
    # Parts of a query's results are ranked first, so that the last ranking reads k rows of each.
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = Window.partitionBy("item_id", F.pmod(F.hash("doc_id"), F.lit(64))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
