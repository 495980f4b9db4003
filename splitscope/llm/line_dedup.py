"""Delete passages that repeat earlier ones, by winnowing over line hashes.

Texts are wrapped anew into lines of a fixed number of words, one starting at
every word, so that a passage counts wherever it begins and ends. Of the lines
that start in any ``SPAN`` words in a row, the one with the smallest hash is
selected. Two texts that share a passage of ``LINE + SPAN - 1`` words are thus
bound to select a common line, though only about one line in eight is kept.
Selected lines are joined with the first place that holds them, the match is
extended word by word both ways, and the later run is deleted. The first place
keeps its words, so no passage is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.ngram_join import PAIR_ROWS, maybe_wanted, pack_texts
from splitscope.llm.shingles import list_column, mix, powers, text_slices, word_hashes
from splitscope.session import release_finished, reliable_checkpoint, work_path

LINE = 35
SPAN = 16
_WORD = re.compile(r"[^ \t-\r]+")


def select_lines(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Selected lines of all texts of a slice: first words (from 0 in each text), hashes, and each text's offsets."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    n = len(words)
    up, down = powers(n + 1)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * up[:n], dtype=np.uint64)])
    hashes = np.full(n + 2 * SPAN, np.iinfo(np.uint64).max, np.uint64)
    starts = np.flatnonzero(np.arange(n) + LINE <= ends)
    hashes[starts + SPAN] = mix((before[starts + LINE] - before[starts]) * down[starts])
    least = hashes
    for step in (1, 2, 4, 8):  # minima of SPAN hashes from each word on
        least = np.minimum(least[:-step], least[step:])
    most = least
    for step in (1, 2, 4, 8):  # the largest minimum of all spans that hold a word
        most = np.maximum(most[:-step], most[step:])
    chosen = starts[most[starts + 1] == hashes[starts + SPAN]]
    places = np.searchsorted(chosen, offsets)
    return chosen - np.repeat(offsets[:-1], np.diff(places)), hashes[chosen + SPAN], places


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, starts, keys``: the selected lines of every document, stored."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                starts, keys, offsets = select_lines(*word_hashes(texts))
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(at, len(texts)) for c in batch.columns[:2]], list_column(starts, offsets, pa.int32()),
                     list_column(keys, offsets, pa.int64())], names=["doc_id", "text_hash", "starts", "keys"])

    path = work_path(docs.sparkSession, "selected-lines")
    source.mapInArrow(fingerprints, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_hash long, starts array<int>, "
                                    "keys array<long>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def repeated_runs(own: np.ndarray, first: np.ndarray, seeds: list[tuple[int, int]], itself: bool) -> list[tuple[int, int]]:
    """Runs (start, end) of ``own`` that ``first`` holds too, grown both ways from matching (own, first) words.

    Within one text, a run that overlaps its source leaves a whole line of it.
    """
    found, grown = [], {}
    for a, b in sorted(seeds):
        if a < grown.get(a - b, 0):
            continue
        size = min(len(own) - a, len(first) - b)
        differing = np.flatnonzero(own[a:a + size] != first[b:b + size])
        end = a + (int(differing[0]) if len(differing) else size)
        size = min(a, b)
        differing = np.flatnonzero(own[a - size:a] != first[b - size:b])
        start = a - size + (int(differing[-1]) + 1 if len(differing) else 0)
        grown[a - b] = max(end, a + 1)
        if end - start >= LINE:
            if itself:
                start = max(start, start - (a - b) + LINE + SPAN - 1)
            if start < end:
                found.append((start, end))
    return found


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, repeated``: runs of words (start, end) to delete, for documents that have any.

    The first place of a passage is in the document with the smallest id. Rows that
    repeat an id and its text count as one document.
    """
    lines = fingerprint_documents(docs).select("doc_id", "text_hash", F.explode(F.arrays_zip("starts", "keys")).alias("line")).select(
        "doc_id", "text_hash", F.col("line.starts").alias("start"), F.col("line.keys").alias("key"))
    shared = reliable_checkpoint(lines.groupBy("key").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("key"))
    release_finished(docs.sparkSession)
    place = F.struct("doc_id", "text_hash", "start")
    repeated = maybe_wanted(lines, "key", shared.select(F.xxhash64("key").alias("hash")))
    # Stored, so that the join deals both sides anew and can split a line that very many documents hold.
    firsts = reliable_checkpoint(repeated.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                                 .where("first <> last").drop("last"))
    seeds = reliable_checkpoint(
        repeated.join(firsts, "key").where(~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_hash", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
        .agg(F.collect_list(F.struct("start", F.col("first.start").alias("first_start"))).alias("seeds")))
    release_finished(docs.sparkSession)
    wanted = seeds.select(F.explode(F.array("text_hash", "first_hash")).alias("hash")).select(F.xxhash64("hash").alias("hash"))
    texts = maybe_wanted(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), "text_hash", wanted)
    texts = pack_texts(texts).dropDuplicates(["doc_id", "text_hash"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdDecompressor()

        def words(packed: pa.Array) -> list[np.ndarray]:
            whole = pa.array([packer.decompress(t).decode() for t in packed.to_pylist()], pa.string())
            return [found[a:b] for _, part in text_slices(whole) for found, at in [word_hashes(part)] for a, b in zip(at[:-1], at[1:])]

        for whole in batches:
            for at in range(0, len(whole), PAIR_ROWS):
                batch = whole.slice(at, PAIR_ROWS)
                runs = [repeated_runs(own, first, [(s["start"], s["first_start"]) for s in seeds], itself)
                        for own, first, seeds, itself in zip(words(batch.column("own")), words(batch.column("first")),
                                                             batch.column("seeds").to_pylist(), batch.column("itself").to_pylist())]
                ends = np.array([end for found in runs for run in found for end in run], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"),
                                                  list_column(ends, np.cumsum([0, *[2 * len(found) for found in runs]]), pa.int32())],
                                                 names=["doc_id", "text_hash", "runs"])

    def at(doc_id: str, text_hash: str) -> Column:
        return F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col(text_hash) == F.col("_hash"))

    pairs = seeds.join(texts.toDF("_id", "_hash", "own"), at("doc_id", "text_hash")).drop("_id", "_hash").join(
        texts.toDF("_id", "_hash", "first"), at("first_id", "first_hash")).drop("_id", "_hash")
    itself = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pairs.select("doc_id", "text_hash", "own", "first", "seeds", itself.alias("itself"))
            .mapInArrow(grow, f"doc_id {kind}, text_hash long, runs array<int>").where(F.size("runs") > 0)
            .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("runs")).alias("repeated")))


def cut_passages(text: str, ends: list[int]) -> tuple[str, int]:
    """A text without runs of words, given as starts and ends by turns, and how many words that removes.

    Where both sides stay, the white space with more line breaks stays between them.
    """
    words = [m.span() for m in _WORD.finditer(text)]
    kept = np.ones(len(words) + 1, bool)
    for start, end in zip(ends[::2], ends[1::2]):
        kept[start:end] = False
    parts, done = [], 0  # text up to ``done`` is written or cut
    edges = np.flatnonzero(kept[1:] != kept[:-1]) + 1
    for start, end in zip(*[iter([*([0] if not kept[0] else []), *edges.tolist()])] * 2):
        before = text[words[start - 1][1]:words[start][0]] if start else ""
        after = text[words[end - 1][1]:words[end][0]] if end < len(words) else ""
        parts.append(text[done:words[start - 1][1]] if start else "")
        if start and end < len(words):
            parts.append(max(before, after, key=lambda s: s.count("\n")))
        done = words[end][0] if end < len(words) else len(text)
    return "".join([*parts, text[done:]]), int(np.count_nonzero(~kept))


def drop_repeated_passages(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The documents without passages of 50 words or more that an earlier document, or place, holds.

    Shared runs of 35 to 49 words may go as well. Case and white space don't count.
    Columns stay as they are, but for ``n_removed_words``, which is added. Documents
    that lose their whole text go, unless ``keep_empty``; null, empty and short texts
    stay untouched.
    """
    repeated = find_repeated_passages(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("repeated").alias("_repeated"))

    @F.pandas_udf("text string, words int")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if r is None else cut_passages(t, r) for t, r in zip(texts, runs)], columns=["text", "words"])

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_removed_words")]
    changed = F.col("_repeated").isNotNull()
    left = docs.join(repeated, same, "left").select(
        *others, "text", changed.alias("_changed"), cut(F.when(changed, F.col("text")), F.col("_repeated")).alias("_cut")).select(
        *others, F.when(F.col("_changed"), F.col("_cut.text")).otherwise(F.col("text")).alias("text"), F.col("_cut.words").alias("n_removed_words"))
    if not keep_empty:
        left = left.where((F.col("n_removed_words") == 0) | F.col("text").rlike(r"\S"))
    order = [F.col(f"`{c}`") for c in docs.columns if c != "n_removed_words"]
    return left.select(*order, "n_removed_words")
