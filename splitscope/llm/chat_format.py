"""Format conversations as training text that parses back to exactly the same turns.

A formatted conversation is ``<s>`` followed by its turns:

    user        [INST] text [/INST]
    system      <<SYS>> text <</SYS>>
    assistant    text </s>
    any other   [ROLE] role [/ROLE] text </s>

The text is parsed again with the grammar above and compared with the source.
Where content holds control strings, the turns differ or parsing fails, and the
conflicting turns are escaped: a backslash goes behind the first character of
each control string (``[\\INST]``), and one more if there are some already, so
that removing one restores the content. This repeats until both are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

_TAILS = r"(?=/?s>|/?INST\]|</?SYS>>|/?ROLE\])"
_CONTROL = re.compile(r"</?s>|\[/?INST\]|<</?SYS>>|\[/?ROLE\]")
_ESCAPE = re.compile(r"([<\[])(\\*)" + _TAILS)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _TAILS)
_MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>> ", " <</SYS>>"), "assistant": (" ", " </s>")}


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: Sequence[Turn], escaped: Sequence[bool]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans of the assistant's texts in it."""
    parts, spans, at = ["<s>"], [], 3
    for (role, text), guard in zip(turns, escaped):
        before, after = _MARKS.get(role, (f"[ROLE] {escape(role) if guard else role} [/ROLE] ", " </s>"))
        body = escape(text) if guard else text
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(body)))
        parts += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted text; ValueError where it breaks the grammar."""
    def body(start: int, end: str) -> tuple[str, int]:
        found = _CONTROL.search(formatted, start)
        if not found or found[0] != end.lstrip() or found.start() - 1 < start or formatted[found.start() - 1] != " ":
            raise ValueError(f"{end.lstrip()} expected after position {start}")
        return unescape(formatted[start:found.start() - 1]), found.end()

    if not formatted.startswith("<s>"):
        raise ValueError("<s> expected")
    turns, at = [], 3
    while at < len(formatted):
        role = next((r for r, (before, _) in _MARKS.items() if formatted.startswith(before, at)), None)
        if role is None:
            if not formatted.startswith("[ROLE] ", at):
                raise ValueError(f"no turn at position {at}")
            role, at = body(at + 7, " [/ROLE]")
            if not formatted.startswith(" ", at):
                raise ValueError(f"no text at position {at}")
            text, at = body(at + 1, " </s>")
        else:
            text, at = body(at + len(_MARKS[role][0]), _MARKS[role][1])
        turns.append((role, text))
    return turns


def _reads_back(formatted: str, turns: Sequence[Turn]) -> bool:
    try:
        return parse(formatted) == list(turns)
    except ValueError:
        return False


def format_turns(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Format turns, escaping those whose content conflicts with the grammar."""
    formatted, spans = render(turns, [False] * len(turns))
    if not _reads_back(formatted, turns):
        guards = [not _reads_back(render([turn], [False])[0], [turn]) for turn in turns]
        formatted, spans = render(turns, guards)
        if not _reads_back(formatted, turns):
            formatted, spans = render(turns, [True] * len(turns))
            if not _reads_back(formatted, turns):
                raise ValueError("conversation can't be formatted reversibly")
    return formatted, spans


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``rows`` hold ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by ``turn`` (null first, ties by role and text); repeated rows are
    turns of their own. Null roles and texts count as empty. ``loss_spans`` are the
    code-point ranges of the assistant's texts, on which a model is to be trained.
    A conversation is one training example and has to fit into a task's memory.
    """
    turn = F.struct(F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,stop:int>>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        made = [format_turns(list(zip(r, t))) for r, t in zip(roles, texts)]
        return pd.DataFrame({"formatted": [text for text, _ in made],
                             "loss_spans": [[{"start": a, "stop": b} for a, b in spans] for _, spans in made]})

    return grouped.withColumn("made", formatted("turns.role", "turns.text")).select(
        "conv_id", "made.formatted", "made.loss_spans")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss mask.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
                turns = parse(text)
                trained = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
                whole = "".join(f"{role}\n{content}\n" for role, content in turns)
                out.append((conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(trained),
                            hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
