"""Fingerprints of texts that are sensitive to edit distance, by order MinHash.

A text is a series of overlapping runs of words, each numbered by how often the
text held it before. For every component of the fingerprint, the runs with the
smallest hashes are selected and, in the order in which they stand in the text,
hashed together. Two texts agree in a component only if they share these runs
and their order, so moved passages count as edits, which plain MinHash ignores.

Each component needs its own order of hashes. All of them come from one sorted
list: the order of component j starts at j parts of the range of hashes and
wraps around at its end. The work per text thus grows with the sum of its
length and the fingerprint's, not with their product. Only Spark's own
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 64
_PIECE = 8  # hexadecimal digits of a component


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _numbered_hashes(ordered: Column, mask: Column) -> Column:
    """Hashes of runs and their numbers, for sorted hashes with positions in the bits of ``mask``, which stay."""
    def again(sorted_hashes: Column, i: Column) -> Column:
        return (i > 0) & (F.get(sorted_hashes, i - 1).bitwiseOR(mask) == F.get(sorted_hashes, i).bitwiseOR(mask))

    def hashed(x: Column, number: Column) -> Column:
        return F.xxhash64(x.bitwiseOR(mask), number).bitwiseOR(mask) - mask + x.bitwiseAND(mask)

    def numbers(repeated: Column) -> Column:
        """1, 2, ... for each series of equal hashes."""
        starts = F.array_compact(F.transform(repeated, lambda x, i: F.when(~again(repeated, i), i)))
        return _with(starts, lambda s: F.flatten(F.transform(s, lambda start, i: F.sequence(
            F.lit(1), F.coalesce(F.get(s, i + 1), F.size(repeated)) - start))))

    first = F.transform(F.filter(ordered, lambda x, i: ~again(ordered, i)), lambda x: hashed(x, F.lit(0)))
    later = _with(F.filter(ordered, lambda x, i: again(ordered, i)), lambda r: F.zip_with(r, numbers(r), hashed))
    return F.concat(first, later)


def order_minhash(text: Column, words: int = 3, selected: int = 2, size: int = SIZE) -> Column:
    """The fingerprint of a text column, ``size`` components of 8 hexadecimal digits.

    Runs of ``words`` words are used, shorter ones at the text's end; ``selected``
    of them make up a component. White space separates words and doesn't count
    otherwise. Null counts as empty, and every empty text has the same fingerprint.
    """
    def fingerprint(runs: Column) -> Column:
        count = F.size(runs)
        # Positions from 1 take the lowest bits of a hash, as many as this text needs.
        mask = F.pow(F.lit(2), F.floor(F.log2(count.cast("double"))) + 1).cast("long") - 1
        return _with(mask, lambda m: _with(
            F.sort_array(F.transform(runs, lambda x, i: x.bitwiseOR(m) - m + i + 1)),
            lambda ordered: _with(F.sort_array(_numbered_hashes(ordered, m)), lambda hashes: components(runs, hashes, m, count))))

    def components(runs: Column, hashes: Column, mask: Column, count: Column) -> Column:
        starts = F.array(*[F.lit(-2**63 + j * (2**64 // size)) for j in range(size)])
        marked = F.sort_array(F.concat(hashes, F.transform(starts, lambda s: s.bitwiseOR(mask) - mask)))
        places = F.array_compact(F.transform(marked, lambda x, i: F.when(x.bitwiseAND(mask) == 0, i)))

        def component(place: Column, j: Column) -> Column:
            chosen = F.sort_array(F.array(*[F.get(hashes, (place - j + k) % count).bitwiseAND(mask) for k in range(selected)]))
            return F.right(F.hex(F.xxhash64(F.transform(chosen, lambda at: F.get(runs, (at - 1).cast("int"))))), F.lit(_PIECE))

        return F.array_join(F.transform(places, lambda place, j: F.lpad(component(place, j), _PIECE, "0")), "")

    hashed = F.transform(F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")), "[ \t-\r]+"), lambda w: F.xxhash64(w))
    runs = _with(hashed, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)])))
    return _with(runs, fingerprint)


def likeness(one: Column, other: Column, size: int = SIZE) -> Column:
    """The share of components, from 0 to 1, in which two fingerprints agree."""
    def pieces(prints: Column) -> Column:
        return F.regexp_extract_all(prints, F.lit(f"(.{{{_PIECE}}})"))

    same = F.zip_with(pieces(one), pieces(other), lambda a, b: a == b)
    return F.size(F.filter(same, lambda x: x)) / F.lit(float(size))
