"""Reject documents by word and repetition rules, and by lines that a host repeats on many pages.

Lines are normalised (case, digits, punctuation and white space don't count)
and hashed. A line that many different documents of one host hold is
boilerplate and is removed; a document that loses most of its text that way is
rejected. Copies of one document shouldn't turn its text into boilerplate, so
near copies are found first and count as one document. Two documents are near
copies if the lines that they don't share still read alike: an edited line does,
the own text of two pages with the same frame doesn't.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shingles import (line_hashes, list_column, shingle_hashes, smallest_hashes, text_slices, word_codes,
                                     word_hashes)
from splitscope.session import reliable_checkpoint

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
#: Byte values that don't count in a normalised line: all of ASCII but letters.
_NO_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "line_hashes array<long>, line_numbers array<int>, line_sizes array<int>, keys array<long>, codes binary")
#: Keys by which near copies meet. If 30 % of the windows are a text's own, one key in 12 is among them in 99 of 100 cases.
_KEYS = 12


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of marks in each text, given where the texts start and end."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def repeated_words(windows: np.ndarray, offsets: np.ndarray, word_offsets: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words which the text holds twice or more."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    for row in np.flatnonzero(np.diff(word_offsets) > size):
        own = windows[offsets[row]:offsets[row + 1]]
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            covered = np.zeros(len(own) + size - 1, dtype=bool)
            found = np.concatenate([order[1:][same], order[:-1][same]])
            for k in range(size):
                covered[found + k] = True
            counts[row] = covered.sum()
    return counts


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Word, symbol and repetition counts and hashed lines of every text, read once.

    Returns ``doc_id, host, text_hash`` and the measures; a null text has no words.
    """
    keys = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("text_hash"))
    source = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("text_hash"),
                         F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(3)):
                words, word_offsets = word_hashes(texts, lower=False)
                windows, offsets = shingle_hashes(words, word_offsets, 3)
                lines = line_hashes(texts, _NO_LETTERS)
                values = texts.to_pylist()
                chars = np.array([len(t) - sum(map(t.count, _SPACES)) for t in values], np.int64)
                symbols = np.array([sum(map(t.count, SYMBOLS)) for t in values], np.int64)
                full = [[x for x in t.split("\n") if x.strip(_SPACES)] for t in values]
                repeated = np.array([len(x) - len(set(x)) for x in full], np.int64)
                columns = [c.slice(start, len(texts)) for c in batch.columns[:3]]
                columns += [pa.array(x, pa.int64()) for x in (np.diff(word_offsets), chars, symbols, repeated,
                                                              repeated_words(windows, offsets, word_offsets))]
                columns += [list_column(lines.hashes, lines.offsets, pa.int64()),
                            list_column(lines.numbers, lines.offsets, pa.int32()),
                            list_column(lines.sizes, lines.offsets, pa.int32()),
                            list_column(*smallest_hashes(windows, offsets, _KEYS), pa.int64()),
                            word_codes(texts, words, word_offsets)]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:3], *names])

    names = [part.strip().split()[0] for part in _MEASURES.split(", ")]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema)
    return source.mapInArrow(measure, f"{kinds}, {_MEASURES}")


def near_copies(one: bytes, other: bytes) -> bool:
    """Whether two texts, given by their word codes, are edited copies of each other.

    Lines that both hold are set aside. The rest must agree in a third of its runs of
    three words, which an edit of up to 3 words in 10 leaves, or be less than 2 % of the texts.
    """
    a, b = Counter(one.split(b"\0")), Counter(other.split(b"\0"))
    rest = [a - b, b - a]
    runs = []
    for lines in rest:
        found = Counter()
        for line, n in lines.items():
            line = b"\0" + line + b"\0"
            for k in range(max(len(line) - 2, 1)):
                found[line[k:k + 3]] += n
        runs.append(found)
    total = runs[0].total() + runs[1].total()
    different = total - 2 * (runs[0] & runs[1]).total()
    return 3 * different <= 2 * total or 50 * different < len(one) + len(other)


def find_near_copies(measured: DataFrame) -> DataFrame:
    """``row, original``: rows of ``measure_documents`` that are copies of an earlier row of their host, and that row."""
    keys = measured.select("row", F.explode("keys").alias("key"), "host").select("row", F.xxhash64("key", "host").alias("key"))
    firsts = (keys.groupBy("key").agg(F.min("row").alias("original"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1").drop("rows"))
    pairs = keys.join(firsts, "key").where("row > original").select("row", "original").distinct()
    texts = measured.select("row", "codes")

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([near_copies(a, b) for a, b in zip(one, other)], dtype=bool)

    return (pairs.alias("p").join(texts.alias("a"), F.col("p.row") == F.col("a.row"))
            .join(texts.alias("b"), F.col("p.original") == F.col("b.row"))
            .where(alike("a.codes", "b.codes"))
            .groupBy(F.col("p.row").alias("row")).agg(F.min("p.original").alias("original")))


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                    max_documents: int = 10, max_percent: int = 5, min_left_percent: int = 30) -> DataFrame:
    """One row per document with its measures, its boilerplate lines and the verdict ``kept``.

    ``base_failed`` marks fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows. A line counts as
    boilerplate if more than ``max_percent`` of its host's different documents, and
    more than ``max_documents``, hold it (near copies count as one, documents without
    a host form one), so a host's size doesn't change the outcome; a document is also rejected if less than
    ``min_left_percent`` of its letters remain without such lines. Null and empty
    texts fail. ``boilerplate_lines`` are line numbers from 0. Rows that repeat an id
    and its text stay and get equal verdicts.
    """
    measured = reliable_checkpoint(measure_documents(docs, host).withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", "host", F.explode(F.arrays_zip("line_hashes", "line_numbers", "line_sizes")).alias("line"))
    lines = lines.select("row", "host", F.col("line.line_hashes").alias("hash"),
                         F.struct("line.line_numbers", "line.line_sizes").alias("line"))
    copies = reliable_checkpoint(find_near_copies(measured))
    documents = measured.where(F.size("line_hashes") > 0).select("row", "host", "line_hashes").join(copies, "row", "left").select(
        F.coalesce("original", "row").alias("document"), "host", "line_hashes")
    hosts = documents.groupBy(F.col("host").alias("_host")).agg(F.count_distinct("document").alias("all_documents"))
    frequent = (documents.select("document", "host", F.explode("line_hashes").alias("_hash"))
                .groupBy("host", "_hash").agg(F.count_distinct("document").alias("documents"))
                .where(F.col("documents") > max_documents)
                .join(hosts, F.col("host").eqNullSafe(F.col("_host")))
                .where(100 * F.col("documents") > max_percent * F.col("all_documents")).select("_host", "_hash"))
    found = (lines.join(frequent, (F.col("hash") == F.col("_hash")) & F.col("host").eqNullSafe(F.col("_host")), "left_semi")
             .groupBy("row").agg(F.collect_list("line").alias("boilerplate")))
    size = F.aggregate("line_sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    lost = F.aggregate("boilerplate", F.lit(0).cast("long"), lambda total, x: total + x["line_sizes"])
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measured.join(found, "row", "left")
            .withColumn("lost", F.coalesce(lost, F.lit(0)))
            .select("doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (100 * (size - F.col("lost")) >= min_left_percent * size)).alias("kept"),
                    F.coalesce(F.array_sort(F.col("boilerplate.line_numbers")), F.array().cast("array<int>"))
                    .alias("boilerplate_lines")))


def without_lines(text, numbers):
    """A text column without the lines whose numbers (from 0) an array column holds."""
    left = F.filter(F.split(text, "\n", -1), lambda _, number: ~F.array_contains(numbers, number))
    return F.when(F.size(numbers) > 0, F.array_join(left, "\n")).otherwise(text)


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their boilerplate lines; columns stay as they are."""
    verdicts = (judge_documents(docs, **rules).where("kept").dropDuplicates(["doc_id", "text_hash"])
                .select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"),
                        F.col("boilerplate_lines").alias("_lines")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(verdicts, same).withColumn("text", without_lines(F.col("text"), F.col("_lines"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
