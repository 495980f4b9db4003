"""Each operator against brute force, exact round trips or small hand-made rows, odd ones included.

All texts, turns and credentials here are made up for the tests.
"""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from splitscope.llm import (chat_format, components, decontamination, html_text, jobs, line_dedup, ngram_join,
                            piece_tokens, quality_rules, secret_scan, shingles, url_filter)
from splitscope.session import share_package

DOCS = "doc_id long, text string, source string, lang string"


def words_of(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("able bring cold dust even fish grow hand idea jump kind lamp".split()) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def make(spark):
    share_package(spark)

    def build(*rows):
        return spark.createDataFrame([(*r, *["s", "en"][len(r) - 2:]) if len(r) < 4 else r for r in rows], DOCS)

    return build


@pytest.fixture(scope="module")
def odd(make):
    """Nulls, empty texts, white space, repeated rows, a repeated id and one very long line."""
    return make((1, None), (2, ""), (3, " \n\t\n"), (4, "one"), (4, "one"), (4, "other text"), (None, "no id"), (5, "ß😀 " * 40_000),
                (6, prose(6, 80), None, None))


def test_hashing_a_large_column_needs_little_memory():
    texts = pa.array([prose(i, 2000) for i in range(400)])
    tracemalloc.start()
    for _, part in shingles.text_slices(texts):
        shingles.distinct_per_text(*shingles.shingle_hashes(*shingles.word_hashes(part), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 5_000_000 and peak < 30_000_000


def test_similar_documents_match_brute_force(make):
    rng, rows = random.Random(1), []
    for group in range(12):
        base = prose(group, rng.choice([3, 12, 60, 300])).split()
        for _ in range(6):
            own = [w if rng.random() > 0.02 else "changed" + str(rng.randrange(9)) for w in base]
            rows.append((len(rows) * 3, " ".join(own)))
    rows += [(1, None), (2, ""), (4, "a b"), (5, "A  b")]
    sets = {}
    for key, text in rows:
        w = words_of(text)
        sets[key] = {tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    name = {key: key for key in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
        if all(name[name[k]] == name[k] for k in name):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           ngram_join.link_similar_documents(make(*rows), 4, 85).collect()}
    assert got == {key: (len(sets[key]), name[key]) for key in sets}


def test_a_passage_of_many_documents_compares_few_pairs(make, monkeypatch):
    passage = prose(77, 60)
    rows = [(i, f"{prose(100 + i, 45)} {passage}") for i in range(2000)] + [(5000, f"{prose(100, 45)} changed {passage}")]
    compared = []
    search = ngram_join.SimilarityJoin.search_leaves

    def counted(self, blocks, texts):
        compared.append(blocks.groupBy("key").count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] or 0)
        return search(self, blocks, texts)

    monkeypatch.setattr(ngram_join.SimilarityJoin, "search_leaves", counted)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.link_similar_documents(make(*rows), 4, 85).collect()}
    assert found == {**{i: i for i in range(2000)}, 5000: 0}
    assert sum(compared) < 100_000  # of two million


def test_a_short_common_passage_makes_no_more_keys(make, monkeypatch):
    """Similar texts that share a passage with many others still meet by the rest of their words."""
    passage = prose(78, 60)
    rows = [(i, f"{prose(3000 + i, 150)} {passage}") for i in range(400)] + [(5000, f"{prose(3000, 150)} changed {passage}")]
    parted = []
    rare = ngram_join.SimilarityJoin.rare_grams
    monkeypatch.setattr(ngram_join.SimilarityJoin, "rare_grams", lambda self, nodes, texts: parted.append(nodes.count()) or rare(self, nodes, texts))
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.link_similar_documents(make(*rows), 4, 85).collect()}
    assert found == {**{i: i for i in range(400)}, 5000: 0}
    assert sum(parted) < 20  # of 401


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_similar_sets_share_as_many_keys_as_stated(percent):
    rng = np.random.default_rng(5)
    for n in [1, 2, 5, 17, 60, 127, 128, 300, 1000]:
        for _ in range(20):
            whole = np.sort(rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2))
            least = -(-percent * n // 100)
            part = np.sort(rng.permutation(whole)[:rng.integers(least, n + 1)])
            (a, a_shared), (b, b_shared) = (ngram_join.group_keys(x, ngram_join.mix(x), percent) for x in (whole, part))
            assert len(np.intersect1d(a, b)) >= max(a_shared, b_shared)


def test_components_grow_by_links(spark):
    first = components.connected_components(spark.createDataFrame([(1, 2), (5, 6), (8, 9)], "a long, b long"))
    more = spark.createDataFrame([(2, 6), (6, 5), (11, 12)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.join_components(first, more).collect()}
    assert got == {1: 1, 2: 1, 5: 1, 6: 1, 8: 8, 9: 8, 11: 11, 12: 11}


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b").unionAll(spark.createDataFrame([(90, 91)], "a long, b long"))
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{n: 0 for n in range(41)}, 90: 90, 91: 90}


def test_quality_counts_match_brute_force(make):
    texts = ["a b c a b c\nx\nx\n \n#5 $", prose(1, 70), "a b a b a", None, "", "é è | <b>"]
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(make(*enumerate(texts))).collect()}
    for key, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(often))
        row = got[key]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(words) < 50 or 100 * len(often) > 50 * len(words))


def test_boilerplate_lines_go_and_depleted_documents_too(make):
    notice = prose(99, 60)
    rows = [(i, f"{prose(i, 90)}\n{notice}", "host") for i in range(30)] + [(50, f"{notice}\nshort end", "host"), (60, notice, "else")]
    left = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(make(*[(*r, "en") for r in rows])).collect()}
    assert left == {**{i: prose(i, 90) for i in range(30)}, 60: notice}


def test_edited_copies_do_not_become_boilerplate(make):
    rows = []
    for group in range(3):
        base = [prose(1000 * group + k, 12).split() for k in range(8)]
        for copy in range(1000):
            text = [list(line) for line in base]
            text[copy % 8][copy // 8 % 12] = f"edit{copy}"
            rows.append((len(rows), "\n".join(map(" ".join, text)), "host", "en"))
    left = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(make(*rows)).collect()}
    assert left == {r[0]: r[1] for r in rows}


def test_length_does_not_change_what_a_copy_is():
    """Texts of random word codes: copies with a tenth of their words edited, and other texts, short and very long."""
    rng = np.random.Generator(np.random.PCG64(6))
    for n in (12, 200, 4000, 40_000):
        for _ in range(3):
            text, other = rng.integers(1, 256, (2, n), np.uint8)
            edited = np.where(np.arange(n) % 10 == 5, other, text)
            assert quality_rules.near_copies(b"\0" + text.tobytes(), b"\0" + edited.tobytes())
            assert not quality_rules.near_copies(b"\0" + text.tobytes(), b"\0" + other.tobytes())


def test_a_long_block_on_many_pages_is_boilerplate(make):
    block = "\n".join(prose(500 + k, 8) for k in range(40))
    own = {i: "\n".join(prose(1000 + 3 * i + k, 8) for k in range(3)) for i in range(100)}
    rows = quality_rules.judge_documents(make(*[(i, f"{text}\n{block}", "host", "en") for i, text in own.items()])).collect()
    assert all(r["boilerplate_lines"] == list(range(3, 43)) and not r["kept"] for r in rows)


def test_lines_of_few_pages_stay_on_a_large_host(make):
    rows = [(i, f"{prose(i, 60)}\n{'read more' if i % 40 == 0 else 'own' + 'x' * i}\nall pages", "host", "en") for i in range(1200)]
    found = {r["doc_id"]: r["boilerplate_lines"] for r in quality_rules.judge_documents(make(*rows)).collect()}
    assert found == {i: [2] for i in range(1200)}


def test_later_repeated_passages_go(make):
    shared = "\n".join(prose(i, 20) for i in range(4))
    rows = [(1, f"first\n{shared}\nend"), (2, f"{prose(8, 60)}\n{shared}"), (3, prose(9, 60)), (4, shared), (5, f"{prose(5, 20)}\n{prose(5, 20)}")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_passages(make(*rows)).collect()}
    assert got == {1: rows[0][1], 2: prose(8, 60), 3: rows[2][1], 5: rows[4][1]}


def test_repeated_passages_go_from_inside_lines(make):
    """Against brute force: of random texts that share passages, later copies of 50 words or more are gone, and nothing else."""
    rng, passages = random.Random(8), [prose(300 + i, n).split() for i, n in enumerate((50, 51, 64, 200, 34))]
    rows, want = [(0, " ".join(w for p in passages for w in [*p, "stop"]))], {}
    for key in range(1, 60):
        text, left = [], []
        for part in range(rng.randrange(1, 4)):
            own = [f"own{key}x{part}x{k}" for k in range(rng.randrange(1, 40))]
            shared = rng.choice(passages)
            text += own + shared
            left += own if len(shared) >= 50 else own + shared
        rows.append((key, "".join(w + rng.choice([" ", " ", " ", "\n"]) for w in text)))
        want[key] = left
    got = {r["doc_id"]: r["text"].split() for r in line_dedup.drop_repeated_passages(make(*rows)).collect()}
    assert got.pop(0) == rows[0][1].split()
    assert got == want


def test_cuts_keep_the_stronger_break():
    cases = {("a b c d", (1, 3)): "a d", ("a\nb c\nd", (1, 3)): "a\nd", ("a b\n\nc d", (1, 2)): "a\n\nc d", (" a b", (0, 1)): "b", ("a b ", (1, 2)): "a",
             ("a b c", (0, 3)): "", ("a b c d e", (3, 4, 1, 2)): "a c e", ("a b c d", (1, 3, 2, 4)): "a"}
    assert {k: line_dedup.cut_passages(k[0], list(k[1]))[0] for k in cases} == cases


def test_a_text_that_repeats_itself_keeps_one_passage(make):
    part = prose(5, 60)
    rows = make((1, f"{part} {part}\n{part} end"), (2, "word " * 400))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_passages(rows).collect()}
    assert got[1] == f"{part}\nend" or got[1] == f"{part} end"
    assert 50 <= len(got[2].split()) < 60


def test_benchmark_items_are_found_in_long_documents(make, spark):
    item = prose(70, 45)
    changed = item.split()
    changed[20] = "changed"
    items = spark.createDataFrame([(1, item), (2, prose(71, 30)), (3, None)], "item_id long, text string")
    docs = make((1, f"{prose(1, 9000)} {item.upper()} {prose(2, 500)}"), (2, " ".join(changed)), (3, prose(3, 4000)), (4, None))
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): pytest.approx(36 / 41)}
    assert {r["doc_id"] for r in decontamination.drop_leaking_documents(docs, items).collect()} == {3, 4}


def test_chat_round_trip_of_control_strings():
    rng = random.Random(4)
    parts = ["<", "s>", "</s>", "[INST]", " [/INST]", "\\", "<<SYS>>", "[ROLE]", " ", "a", "[\\INST]", "<\\/s>"]
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "tool", "", "</s>"]), "".join(rng.choices(parts, k=rng.randrange(7))))
                 for _ in range(rng.randrange(5))]
        text, spans = chat_format.format_turns(turns)
        assert chat_format.parse(text) == turns
        assert [chat_format.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_tokens_match_the_library(make):
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    texts = [None, "", " ", "  a  b \n\n c ", "▁x▁▁ y", "\t ﬁ½ 漢字 😀", prose(1, 500)]
    for row in piece_tokens.encode_texts(make(*enumerate(texts)), jobs.piece_model()).collect():
        ids = model.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["decoded_text"] == model.decode(ids)


def test_main_text_of_pages():
    page = ("<html><body class='with-sidebar'><nav><p>Menu, with, commas, and, more</p></nav><div class='ad'>Buy</div><article><h1>T &amp; t</h1>"
            "<p>One  <b>two<br>three<p>four<script>var a='</p>'</script></article><div id=comments><p>Nice, text, indeed</p></div></body>")
    assert html_text.main_text(page) == "T & t\n\nOne two three\n\nfour"
    assert html_text.main_text("<div id=a><p>Long, text, here.</p><p>More</p></div><form>x</form>") == "Long, text, here.\n\nMore"
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_no_article_is_lost_to_one_class_or_a_form():
    article = "<p>Long, true, text of the article, with commas.</p>" * 4
    want = "\n\n".join(["Long, true, text of the article, with commas."] * 4)
    assert html_text.main_text(f"<div class='post social-science'>{article}</div><div><p>Other</p></div>") == want
    assert html_text.main_text(f"<h1 class='page-header'>Title</h1><div>{article}</div>") == f"Title\n\n{want}"
    assert html_text.main_text(f"<body><form action=x><input>{article}</form>") == want
    assert html_text.main_text(f"<article><p>Short, but it.</p></article><div class='comments'>{article}</div>") == "Short, but it."
    assert html_text.main_text(f"<div>{article}</div><form><p>Your name</p></form><div class='social'><p>Follow us</p></div>") == want


def test_url_rules_and_terms():
    judge = url_filter.UrlJudge([("org", "/", "allow"), ("example.org", "/es/", "block")], ["casino"], ["free", "bets"], 2)
    verdicts = {u: judge.judge(u)[2::3] for u in ["http://A.Example.ORG/es/1", "http://casino.org/x", "http://casino.com", "http://free-bets.com",
                                                  "http://free.com/free", "http://casinos.com", None]}
    assert list(verdicts.values()) == [("example.org/es/", "block"), ("org/", "allow"), (None, "block"), (None, "block"),
                                       (None, "allow"), (None, "allow"), (None, "allow")]


def test_secret_forest_on_held_out_findings(spark, make):
    ids = spark.range(600).select(F.sha2(F.col("id").cast("string"), 256).alias("d"), (F.col("id") % 2 == 0).alias("is_secret"))
    rows = ids.select(F.lit("a.py").alias("path"), F.when(F.col("is_secret"), F.substring("d", 1, 40)).otherwise(
        F.concat(F.lit("get_user_name"), F.substring("d", 1, 3), F.lit("1"))).alias("candidate"),
        F.when(F.col("is_secret"), 'key = "').otherwise("call ").alias("before"), F.lit('"').alias("after"), "is_secret")
    forest = secret_scan.train_forest(rows, trees=5, depth=4)
    docs = make((1, 'the token = "0123456789abcdef0123456789abcdef01234567" here'), (2, "call get_user_name123x now"), (3, None), (4, ""))
    assert {r["doc_id"]: r["is_secret"] for r in secret_scan.scan_secrets(docs, forest).collect()} == {1: True, 2: False}


def test_values_of_credential_names_are_candidates(make):
    """The credentials are made up for this test."""
    texts = {'password = "hunter2pass"': "hunter2pass", 'password = "correct-horse-battery"': "correct-horse-battery",
             "token: abcdefghijklmnopqrstuvwxyz": "abcdefghijklmnopqrstuvwxyz", "SECRET_KEY=AB12cd34EF56gh78": "AB12cd34EF56gh78",
             "login(pwd='a b\\'c!', x)": "a b\\'c!", 'db_password: str = "x"': "x", "f(api_key=k#9,)": "k#9",
             "see 0123456789abcdef==": "0123456789abcdef==", "postgres://admin:tulip@host/db": "tulip",
             "-H 'Authorization: Bearer abcdefghijkl'": "abcdefghijkl", '{"auth_token": "ü&="}': "ü&="}
    rows = secret_scan.find_candidates(make(*enumerate(texts))).collect()
    found = {(r["doc_id"], r["candidate"]): r["before"] for r in rows}
    for number, (text, value) in enumerate(texts.items()):
        assert found[number, value] == text[:text.index(value)]


def test_stored_tables_run_whole(spark, data_root):
    base = os.path.join(data_root, "odd")
    pages = spark.read.parquet(f"{base}/pages.parquet").count()
    assert jobs.page_texts(spark, base).count() == jobs.url_verdicts(spark, base).count() == pages
