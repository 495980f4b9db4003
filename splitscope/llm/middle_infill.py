"""Reorder texts for fill-in-the-middle training: a model reads both ends and learns to write the middle.

Cuts fall only between units, which are runs of letters or single other
characters. A text's cut points form a compressed set in the manner of Roaring
bitmaps: one container for each 65,536 characters, stored as an array, a bitmap
or runs, whichever is smallest. The n-th cut point is found by the containers'
cumulative counts and a selection inside one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
CUT = T.StructType([T.StructField(name, T.LongType()) for name in ("units", "first", "last")])


class ArrayContainer:
    """Sorted offsets, two bytes each."""

    def __init__(self, members: np.ndarray):
        self.values = np.flatnonzero(members).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class BitmapContainer:
    """One bit for each offset, with the number of members before each word of 64."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(-(-len(members) // 64) * 8, np.uint8)
        packed = np.packbits(members, bitorder="little")
        bits[:len(packed)] = packed
        self.words = bits.view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - self.before[word]])


class RunContainer:
    """Starts of runs of consecutive offsets, with the number of members before each run."""

    def __init__(self, members: np.ndarray):
        padded = np.zeros(len(members) + 2, bool)
        padded[1:-1] = members
        edges = np.flatnonzero(padded[1:] != padded[:-1])  # starts and ends by turns
        self.starts = edges[::2]
        lengths = edges[1::2] - self.starts
        self.before = np.cumsum(lengths) - lengths

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class CutPoints:
    """The offsets, in code points, at which a text may be cut: its start and the end of each unit."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = ((codes | 32) - np.uint32(97)) < 26
        members = np.ones(len(codes) + 1, bool)
        members[1:-1] = ~(letters[1:] & letters[:-1])
        self.containers = [self._container(members[at:at + CONTAINER]) for at in range(0, len(members), CONTAINER)]
        self.ends = np.cumsum([np.count_nonzero(members[at:at + CONTAINER]) for at in range(0, len(members), CONTAINER)])

    @staticmethod
    def _container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
        runs = int(members[0]) + np.count_nonzero(members[1:] & ~members[:-1])
        sizes = {ArrayContainer: 2 * np.count_nonzero(members), BitmapContainer: CONTAINER // 8, RunContainer: 4 * runs}
        return min(sizes, key=sizes.get)(members)

    def __len__(self) -> int:
        return int(self.ends[-1])

    def select(self, rank: int) -> int:
        """The cut point with ``rank`` others before it."""
        at = int(np.searchsorted(self.ends, rank, side="right"))
        return at * CONTAINER + self.containers[at].select(rank - (int(self.ends[at - 1]) if at else 0))


@F.pandas_udf(CUT)
def choose_cuts(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of units of each text and the two cut points that two random numbers choose, the smaller first."""
    for texts, one, other in parts:
        rows = []
        for text, a, b in zip(texts, one, other):
            points = CutPoints(text)
            a, b = sorted((a % len(points), b % len(points)))
            rows.append((len(points) - 1, points.select(a), points.select(b)))
        yield pd.DataFrame(rows, columns=["units", "first", "last"], dtype="int64")


def _draw(digest: Column, number: int) -> Column:
    """The ``number``-th (from 0) group of 8 hexadecimal digits as an integer."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, output`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for
    ``suffix_first_percent`` of the cut texts) or ``plain``: ``plain_percent`` of the
    texts, empty and null ones, and those that hold a marker stay as they are, with
    null sizes. Random choices depend on ``seed`` and ``doc_id`` alone, so they don't
    change when a task runs again. Repeated rows get equal results; a missing id
    counts as an empty one. Other columns are left out.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256).alias("digest"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (F.when((F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(F.col("digest"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "text", form.alias("form"),
                       choose_cuts("text", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)).alias("cut"))
    first, last = F.col("cut.first").cast("int"), F.col("cut.last").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, last - first)
    suffix = F.substring("text", last + 1, F.length("text"))
    parts = {"psm": (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), "spm": (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)}
    output = F.when(F.col("form") == "plain", F.col("text"))
    for name, pieces in parts.items():
        output = output.when(F.col("form") == name, F.concat(*[F.lit(p) if isinstance(p, str) else p for p in pieces]))
    cut = F.col("form") != "plain"
    return rows.select("doc_id", F.col("cut.units").alias("n_units"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
                       F.when(cut, F.col("cut.last") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The original text, from the output of ``fill_in_middle`` and its form alone.

    Markers are found from the left; a cut text holds none of its own.
    """
    size = len(PREFIX)
    second = F.when(form == "psm", F.locate(SUFFIX, output)).otherwise(F.locate(PREFIX, output))
    third = F.locate(MIDDLE, output)
    one = F.substring(output, F.lit(size + 1), second - size - 1)
    two = F.substring(output, second + size, third - second - size)
    middle = F.substring(output, third + size, F.length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
