"""Encode texts with a SentencePiece model and decode the ids again.

In most models no piece goes on past a word into the next white-space marker,
so a text's ids are those of its marked words one after another. Each distinct
marked word is therefore segmented once and kept in a table; the ids of a text
are joined from the table by word position. The table belongs to a worker and
is bounded, so words are never shuffled and a lost executor only repeats its
own rows. A model with pieces across markers is given whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
TABLE_WORDS = 400_000
BATCH_ROWS = 128
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
_PROBE = " a  b c ﬁ½ \t x\n"


class PieceTable:
    """Distinct marked words with their packed ids, and with their decoded text where it differs.

    Two generations of at most ``limit`` words each: when the younger one is
    full it becomes the older one, from which words still in use are taken over.
    """

    def __init__(self, model: bytes, limit: int = TABLE_WORDS):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.splits = (not any(MARKER in p.lstrip(MARKER) for p in vocabulary)
                       and self.pieces.decode(self.pieces.encode(_PROBE)) == _PROBE)
        self.lone_marker = np.array([self.pieces.piece_to_id(MARKER)], dtype="<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.respelled: dict[str, str] = {}
        self.limit = limit

    def _segment(self, words: list[str]) -> None:
        """Add words to the table; each starts with a marker, which the encoder puts there itself."""
        ids = self.pieces.encode([w[1:] for w in words], num_threads=1)
        packed = np.fromiter(chain.from_iterable(ids), dtype="<u4").tobytes()
        at = 0
        for word, own, text in zip(words, ids, self.pieces.decode(ids, num_threads=1)):
            self.known[word] = packed[at:at + 4 * len(own)] if own else self.lone_marker
            at += 4 * len(own)
            if " " + text != word:
                self.respelled[word] = " " + text

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed ids of each text, and what they decode to."""
        if not self.splits:
            ids = self.pieces.encode(texts, num_threads=1)
            return [np.array(i, dtype="<u4").tobytes() for i in ids], self.pieces.decode(ids, num_threads=1)
        words = [_MARKED_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > self.limit:
            self.known, self.older, self.respelled = {}, {w: i for w, i in self.known.items() if w not in self.respelled}, {}
        missing = set(chain.from_iterable(words)).difference(self.known)
        if missing:
            self.known.update((w, self.older[w]) for w in missing if w in self.older)
            if new := [w for w in missing if w not in self.known]:
                self._segment(new)
        decoded = ["".join([self.respelled.get(w, w) for w in own] if self.respelled else own)[1:] for own in words]
        return [b"".join([self.known[w] for w in own]) for own in words], decoded


_TABLES: dict[int, PieceTable] = {}


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", begin: bool = True, end: bool = True) -> DataFrame:
    """Encode ``text`` and decode it back, keeping the other columns.

    The column gives way to ``n_tokens``, ``token_ids`` (packed little-endian
    unsigned 32-bit) and ``decoded_text``. Null texts count as empty: they hold
    only the begin and end ids. Rows are never merged or dropped; other columns
    with the new names are replaced. The model file is read once, where the job
    is started.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = [c for c in docs.columns if c not in (text, "n_tokens", "token_ids", "decoded_text")]
    kept = docs.select(*[F.col(f"`{c}`") for c in rest])
    source = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`").cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(model.value)
        if key not in _TABLES:
            _TABLES.clear()
            _TABLES[key] = PieceTable(model.value)
        table = _TABLES[key]
        first = np.array([table.pieces.bos_id()] * begin, dtype="<u4").tobytes()
        last = np.array([table.pieces.eos_id()] * end, dtype="<u4").tobytes()
        for whole in batches:
            for at in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                own, texts = table.encode([value or "" for value in batch.column(len(rest)).to_pylist()])
                ids = [first + i + last for i in own]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(texts, pa.string())],
                    names=[*rest, "n_tokens", "token_ids", "decoded_text"])

    schema = kept.schema.add("n_tokens", "long").add("token_ids", "binary").add("decoded_text", "string")
    return source.mapInArrow(encode, schema)
