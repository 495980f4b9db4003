"""The leak search against all pairs, and chat digests against plain Python. All texts are made up for the tests."""

import hashlib
import random

import pytest

from splitscope.llm import chat_format, decontamination
from splitscope.session import share_package


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("limits", [{}, {"item_block": 7}, {"item_bytes": 500}])
def test_leaks_match_a_comparison_of_all_pairs(spark, limits):
    share_package(spark)
    rng = random.Random(11)

    def prose(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    items = [(i, " ".join(prose(rng.choice([3, 8, 20, 45, 150])))) for i in range(40)] + [(90, None), (91, ""), (92, "one")]
    docs = [(-1, None), (-2, ""), (-3, "One"), (-4, items[0][1].upper())]
    for key in range(120):
        words = prose(rng.choice([0, 30, 400, 3000]))
        for _ in range(rng.randrange(3)):  # whole items and items with some words changed
            item = [w if rng.random() > rng.choice([0, 0, 0.03]) else "changed" for w in rng.choice(items[:40])[1].split()]
            at = rng.randrange(len(words) + 1)
            words[at:at] = item
        docs.append((key, " ".join(words)))
    want = {}
    for key, text in docs:
        own = shingles(text)
        for item, words in items:
            held = shingles(words)
            if held and len(held & own) >= 0.8 * len(held):
                want[key, item] = (len(held & own), len(held & own) / len(held))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), **limits).collect()
    assert {(r.doc_id, r.item_id): (r.n_shared, pytest.approx(r.containment)) for r in found} == want
    assert len(found) == len(want) > 60


def test_chat_digests_match_plain_python(spark):
    share_package(spark)
    chats = {
        1: [(2, "assistant", "second"), (1, "user", "first"), (3, "assistant", "third </s>[INST]")],
        2: [(1, "user", None), (2, "assistant", None)],
        3: [(1, None, "no role"), (None, "system", "no turn"), (2, "assistant", "ß😀\n")],
        4: [(1, "user", "same"), (1, "user", "same"), (1, "assistant", "tie")],
        None: [(1, "assistant", "[/INST]")],
    }
    rows = [(key, *row, "ignored") for key, turns in chats.items() for row in turns]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {r.conv_id: tuple(r)[1:5] for r in chat_format.digest_conversations(chat_format.format_conversations(table)).collect()}
    for key, turns in chats.items():
        ordered = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in turns))
        trained = "".join(text for _, _, role, text in ordered if role == "assistant")
        assert got.pop(key) == (len(turns), digest("".join(f"{role}\n{text}\n" for _, _, role, text in ordered)), len(trained), digest(trained))
    assert not got
    assert chat_format.digest_conversations(chat_format.format_conversations(table.limit(0))).count() == 0
