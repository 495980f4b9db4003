"""Fill-in-the-middle cuts, order-sensitive fingerprints and ranked search against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from splitscope.llm import middle_infill, order_minhash, ranked_search
from splitscope.session import share_package

DOCS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id here"), (5, "ß😀 x" * 40_000), (6, "a <M> b"), (7, "#" * 9)]


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    share_package(spark)


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice(["Salt", "rope", "élan", "x9", "mill", "of"]) + str(rng.randrange(30)) for _ in range(n)]


@pytest.mark.parametrize("text", ["", "a", "ab cd", "letters" * 20_000, "1 2" * 50_000, "ab " * 70_000, "é" * 70_000 + "word" * 40_000 + ". " * 9],
                         ids=["empty", "one", "short", "one run", "bits", "array", "mixed"])
def test_cut_points_match_a_regular_expression(text):
    points = middle_infill.CutPoints(text)
    want = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
    assert len(points) == len(want)
    ranks = {0, len(want) - 1, *random.Random(1).choices(range(len(want)), k=300)}
    assert all(points.select(r) == want[r] for r in ranks)


def test_every_container_selects_its_members():
    rng = np.random.Generator(np.random.PCG64(5))
    for share in (0.001, 0.3, 0.999):
        members = rng.random(65_536) < share
        for kind in (middle_infill.ArrayContainer, middle_infill.BitmapContainer, middle_infill.RunContainer):
            found = kind(members)
            where = np.flatnonzero(members)
            assert all(found.select(r) == where[r] for r in range(0, len(where), max(len(where) // 50, 1)))


def test_infilled_texts_match_plain_python_and_restore(spark):
    rows = ODD + [(100 + i, " ".join(words(i, i % 40)) + " 漢字.") for i in range(200)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", form int")  # the last column's name clashes
    out = middle_infill.fill_in_middle(docs).withColumn("back", middle_infill.restore_text(F.col("output"), F.col("form")))
    got = Counter(tuple(r) for r in out.collect())
    want = Counter()
    for key, text in rows:
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        ends = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
        a, b = sorted(ends[x % len(ends)] for x in h[:2])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want[key, len(ends) - 1, "plain", None, None, text, text] += 1
        elif h[3] % 100 < 20:
            want[key, len(ends) - 1, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text] += 1
        else:
            want[key, len(ends) - 1, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text] += 1
    assert got == want and {k[2] for k in want} == {"plain", "psm", "spm"}


def likeness_of(spark, pairs):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    prints = [order_minhash.order_minhash(F.col(c)) for c in "ab"]
    return [r[0] for r in df.orderBy("i").select(order_minhash.likeness(*prints)).collect()]


def test_fingerprints_follow_edits_and_order(spark):
    base = words(1, 400)
    other = words(2, 400)
    edits = [base[:300] + other[:100], base[:200] + other[:200], base[200:] + base[:200], other]
    quarter, half, moved, apart = likeness_of(spark, [(" ".join(base), " ".join(e)) for e in edits])
    assert 1 > quarter > half > apart == 0
    blocks = [base[i:i + 20] for i in range(0, 400, 20)]
    random.Random(3).shuffle(blocks)
    shuffled = " ".join(w for b in blocks for w in b)
    assert likeness_of(spark, [(" ".join(base), shuffled)])[0] < 0.7 < likeness_of(spark, [(" ".join(base), " ".join(base[:-5]))])[0]
    assert moved < 0.8


def chained(*values):
    """Spark's hash of some strings, longs and ints, as a signed number."""
    seed = 42
    for value, kind in values:
        data = value.encode() if kind == "s" else value.to_bytes(8 if kind == "l" else 4, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_fingerprint(text):
    tokens = [chained((w, "s")) for w in re.split("[ \t-\r]+", text.strip(" \t\n\v\f\r"))]
    runs = [chained(*[(t, "l") for t in tokens[i:i + 3]]) for i in range(len(tokens))]
    mask = 2**len(runs).bit_length() - 1
    before, order = Counter(), []
    for place, run in enumerate(runs):
        order.append((chained((run | mask, "l"), (before[run | mask], "i")) & ~mask, place))
        before[run | mask] += 1
    parts = []
    for j in range(64):
        start = (j * 2**58 - 2**63) & ~mask
        nearest = sorted(order, key=lambda x: (x[0] < start, x))
        chosen = sorted(nearest[k % len(order)][1] for k in range(2))
        parts.append(f"{chained(*[(runs[c], 'l') for c in chosen]) % 2**32:08X}")
    return "".join(parts)


def test_fingerprints_match_plain_python(spark):
    texts = ["", "one", "to be to be", " to be\n or not " * 70, *[" ".join(words(i, 3 * i)) for i in range(1, 60)], "ß 😀 " * 300]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("t", order_minhash.order_minhash(F.col("t")).alias("f"))
    assert all(r["f"] == plain_fingerprint(r["t"]) for r in rows.collect())


def test_fingerprints_of_odd_texts(spark):
    rows = spark.createDataFrame(ODD, DOCS).select("doc_id", "text", order_minhash.order_minhash(F.col("text")).alias("f")).collect()
    prints = {r["text"] or "": r["f"] for r in rows}
    assert all(re.fullmatch("[0-9A-F]{512}", f) for f in prints.values())
    assert len({r["f"] for r in rows if not (r["text"] or "").strip()}) == 1
    assert len(set(prints.values())) == len({t for t in prints if t.strip()}) + 1


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    held = [(key, Counter(terms_of(text))) for key, text in docs]
    n = sum(bool(c) for _, c in held)
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for key, counts in held:
            m = 50 + 50 * counts.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms_of(text)) if counts[t])
            if score > 0:
                scores.append((-score, key is None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("k", [1, 7, 50])
def test_search_matches_brute_force(spark, k, monkeypatch):
    docs = ODD + [(100 + i, "; ".join(words(i % 350, i % 60))) for i in range(700)]  # half of them twice: ties
    items = [(i, " ".join(words(1000 + i, 12))) for i in range(20)] + [(50, None), (51, ""), (52, "unknown term"), (53, "ÉLAN3 mill7, MILL7")]
    table = spark.createDataFrame([(*d, 1) for d in docs], DOCS + ", score int")
    got = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items, k)


def test_index_rows_do_not_grow_with_a_shard(spark):
    """Parquet readers hold thousands of rows at once, so a row has the postings of one term only."""
    docs = spark.createDataFrame([(i, f"common {' '.join(words(i, 20))}") for i in range(400)], DOCS).coalesce(1)
    index = ranked_search.build_index(docs)
    largest, postings = index.agg(F.max(F.size("places")), F.sum(F.size("places"))).first()
    assert largest == 400 and postings == sum(len(set(terms_of(r["text"]))) for r in docs.collect())


def test_reading_stops_before_the_lists_end():
    """With one clearly best document, most postings stay unread: the stop rule and not the lists' length ends the search."""
    places = np.arange(100_000)
    impacts = np.concatenate([[10**9], np.full(99_999, 5)])
    best, scores = ranked_search.resolve_best([(places, impacts), (places, impacts)], 100_000, 1)
    assert (best.tolist(), scores.tolist()) == ([0], [2 * 10**9])


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert middle_infill.fill_in_middle(docs).count() == 0
    assert ranked_search.search(docs, items).count() == ranked_search.search(spark.createDataFrame([(1, "a")], DOCS), items.where("false")).count() == 0
