"""Judge web addresses by host rules and by a weighted vocabulary.

An address that an explicit rule covers gets that rule's verdict. Any other is
searched for strict and soft terms with one Aho-Corasick automaton: a single
strict term, or several different soft ones, blocks it. A term only counts
between characters that are neither letters nor digits, so ``essex`` does not
hold ``sex``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = ("adult", "casino", "casinos", "escort", "escorts", "gambling", "hentai", "malware", "phishing", "porn",
                "porno", "spam", "viagra", "warez", "xxx")
SOFT_TERMS = ("ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "farm", "free", "jackpot",
              "loan", "loans", "pharmacy", "pill", "pills", "poker", "promo", "sex", "slots", "track", "tracker", "win")

_RESULT = "host string, path string, rule string, strict_terms int, soft_terms int, verdict string"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    return host, path[:next((i for i, c in enumerate(path) if c in "?#"), len(path))]


class UrlJudge:
    """Rules by host, and the automaton of the vocabulary."""

    def __init__(self, rules: Iterable[tuple[str, str, str]], strict: Iterable[str], soft: Iterable[str],
                 soft_limit: int):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for host, path, verdict in rules:
            self.by_host.setdefault(host, []).append((path, verdict))
        self.soft_limit = soft_limit
        self.terms = ahocorasick.Automaton()
        for weight, words in (("soft", soft), ("strict", strict)):
            for word in words:
                self.terms.add_word(word, (weight, word))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule whose host is this one or a parent domain and whose path starts this path."""
        best: tuple[str | None, str | None] = (None, None)
        labels = host.split(".")
        for k in range(len(labels)):
            domain = ".".join(labels[k:])
            for start, verdict in self.by_host.get(domain, ()):
                if path.startswith(start) and len(domain + start) > len(best[0] or ""):
                    best = (domain + start, verdict)
        return best

    def hits(self, url: str) -> tuple[int, int]:
        """Numbers of different strict and soft terms that stand alone in the address."""
        text, found = url.lower(), set()
        if len(self.terms):
            for end, (weight, word) in self.terms.iter(text):
                start = end - len(word) + 1
                if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
                    found.add((weight, word))
        strict = sum(weight == "strict" for weight, _ in found)
        return strict, len(found) - strict

    def judge(self, url: str | None) -> tuple:
        host, path = split_url(url)
        rule, verdict = self.rule(host, path)
        strict, soft = self.hits(url or "")
        return host, path, rule, strict, soft, verdict or ("block" if strict or soft >= self.soft_limit else "allow")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2, url: str = "url") -> DataFrame:
    """Add ``host, path, rule, strict_terms, soft_terms, verdict`` to every row.

    ``rules`` are (host, path start, ``allow`` or ``block``); the longest fitting
    rule wins over the vocabulary. Null, empty and malformed addresses have an
    empty host and path and are allowed unless they hold blocked terms. Columns
    of the input with these names are replaced; repeated rows stay.
    """
    rules, strict, soft = tuple(rules), tuple(strict), tuple(soft)

    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = UrlJudge(rules, strict, soft, soft_limit)
        names = [part.split()[0] for part in _RESULT.split(", ")]
        for urls in batches:
            yield pd.DataFrame([judge.judge(u) for u in urls], columns=names, index=urls.index)

    names = [part.split()[0] for part in _RESULT.split(", ")]
    judged = pages.withColumn("_judged", F.pandas_udf(verdicts, _RESULT)(F.col(url).cast("string")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in names]
    return judged.select(*kept, *[F.col(f"_judged.{n}").alias(n) for n in names])
