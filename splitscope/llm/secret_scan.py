"""Scan texts for secrets and remove false findings with a random forest.

Every long run of key characters with a digit is a candidate, and so are values
assigned to a name such as password or api_key, passwords in addresses and bearer
tokens. A forest trained
from labelled findings tells secrets from commit hashes, card numbers, file
names and the like, by the candidate's length, changes between kinds of
characters and share of dictionary words, and by the path and the words around
it. Everything runs as Spark SQL expressions and Spark's own forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME = (r"(?i:passw(?:or)?d|passphrase|passwd|pwd|secret|token|credential|(?:api|access|private|auth|encryption|signing)[_-]?key"
         r"|auth(?![a-z]))[A-Za-z0-9_.-]{0,24}[\"'\]]{0,2}")
_ASSIGNED = _NAME + r"(?:[ \t]{0,4}:[ \t]{0,4}\w{1,20})?[ \t]{0,8}[:=]{1,3}>?[ \t]{0,8}"
#: Text in one kind of quotes, up to the closing one; a backslash escapes.
_QUOTED = "|".join(rf"(?<={_ASSIGNED}{q})(?=[^{q}\n])[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+){{0,99}}+" for q in "\"'`")
_BARE = rf"(?<={_ASSIGNED})[^\s\"'`:=>][^\s\"'`]*(?<![,;)])"
#: A password in an address, and what follows the word bearer in a request's header.
_SENT = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s:/@]+(?=@)|(?<=[ \t])(?<=(?i:bearer)[ \t]{1,4})[A-Za-z0-9._~+/-]{8,}+={0,2}"
#: Values of any length assigned to a credential's name, and runs of 12 or more key characters, at least one a digit.
#: An equals sign belongs to a run only as padding at its end.
CANDIDATE = (rf"(?<=[=:>\"'` \t])(?<=[=:>][ \t]{{0,8}}[\"'`]?)(?:{_QUOTED}|{_BARE})"
             rf"|{_SENT}"
             r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+(?:={1,2}(?![\"'`]?[A-Za-z0-9+/=_-]))?+")
CONTEXT_CHARS = 60
SECRET_WORDS = ("access", "api", "auth", "bearer", "credential", "key", "passwd", "password", "private", "pwd", "secret",
                "token")
HARMLESS_WORDS = ("card", "checksum", "commit", "digest", "example", "file", "hash", "image", "invoice", "md5", "number",
                  "order", "phone", "placeholder", "revision", "sha1", "sha256", "uuid", "version")
DICTIONARY = ("access", "account", "app", "auth", "base", "client", "code", "config", "data", "default", "demo", "dev",
              "example", "file", "get", "group", "html", "http", "image", "index", "item", "key", "list", "main", "max",
              "min", "name", "node", "page", "password", "path", "prod", "public", "report", "sample", "secret", "server",
              "service", "set", "static", "table", "test", "text", "time", "token", "type", "update", "user", "value",
              "version", "view", "web", "your")
HARMLESS_PATHS = r"(?i)(^|[/._-])(tests?|examples?|samples?|docs?|fixtures?|vendor|node_modules|lock)([/._-]|$)"
FEATURES = ("length", "transitions", "dictionary", "digits", "distinct", "path_like", "harmless_path", "assigned", "quoted",
            "secret_words", "harmless_words")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, number, candidate, before, after``: every candidate of every text with its surroundings.

    ``number`` counts a text's candidates from 0. Null and empty texts have none.
    """
    found = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.col("text").cast("string").alias("text")).where(
        F.col("text").rlike(CANDIDATE))
    pieces = found.select("doc_id", "path", F.split("text", CANDIDATE, -1).alias("between"),
                          F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
    # A name, a sign, a value and a space are 6 characters at least, so 10 earlier candidates fill the context.
    context = f"""transform(found, (candidate, i) -> struct(i AS number, candidate,
        right(concat(array_join(transform(slice(found, greatest(i - 9, 1), least(i, 10)),
                                          (x, k) -> concat(between[greatest(i - 10, 0) + k], x)), ''), between[i]),
              {CONTEXT_CHARS}) AS before,
        left(between[i + 1], {CONTEXT_CHARS}) AS after))"""
    return pieces.select("doc_id", "path", F.inline(F.expr(context)))


def _words_in(text: Column, words: Sequence[str]) -> Column:
    return F.regexp_count(F.lower(text), F.lit(rf"(?<![a-z])({'|'.join(words)})(?![a-z])")).cast("double")


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of ``path, candidate, before, after``; nulls count as empty."""
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("path", "candidate", "before", "after")}
    size = F.greatest(F.length(text["candidate"]), F.lit(1)).cast("double")
    kinds = text["candidate"]
    for kind, name in (("[a-z]+", "!"), ("[A-Z]+", "?"), ("[0-9]+", "#"), (r"[^!?#]+", ".")):
        kinds = F.regexp_replace(kinds, kind, name)
    unknown = F.regexp_replace(F.lower(text["candidate"]), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return findings.withColumns({
        "length": size, "transitions": (F.length(kinds) - 1) / size, "dictionary": 1 - F.length(unknown) / size,
        "digits": F.length(F.regexp_replace(text["candidate"], "[^0-9]", "")) / size,
        "distinct": F.size(F.array_distinct(F.split(text["candidate"], ""))) / size,
        "path_like": (text["candidate"].contains("/") & text["before"].rlike(r"[/.:]$")).cast("double"),
        "harmless_path": text["path"].rlike(HARMLESS_PATHS).cast("double"),
        "assigned": text["before"].rlike(r"""[=:]\s*["'`]?$""").cast("double"),
        "quoted": (text["before"].rlike("""["'`]$""") & text["after"].rlike("""^["'`]""")).cast("double"),
        "secret_words": _words_in(text["before"], SECRET_WORDS),
        "harmless_words": _words_in(F.concat(text["before"], F.lit(" "), text["after"]), HARMLESS_WORDS)})


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(findings))


def train_forest(labelled: DataFrame, max_findings: int = 20_000, trees: int = 24, depth: int = 8,
                 seed: int = 11) -> RandomForestClassificationModel:
    """A forest from labelled findings: ``path, candidate, before, after, is_secret``.

    At most ``max_findings`` of them are used, chosen by a hash of their content;
    findings without a label or candidate are left out.
    """
    rows = labelled.where("is_secret IS NOT NULL AND candidate IS NOT NULL").withColumn("_order", F.xxhash64("candidate", "before", "after"))
    share = 2 * max_findings / max(rows.count(), 1)
    if share < 1:  # far fewer rows than all are put in order
        rows = rows.where(F.pmod("_order", F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    rows = rows.orderBy("_order", "candidate").limit(max_findings)
    rows = _assembled(rows).select("features", F.col("is_secret").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, path: str = "source",
                 threshold: float = 0.5) -> DataFrame:
    """Every candidate of every text with the forest's probability and verdict.

    Returns ``doc_id, path, number, candidate_sha256, length, probability, is_secret``.
    Candidates are given as digests so that the result holds no secrets itself.
    """
    judged = forest.transform(_assembled(find_candidates(docs, path)))
    return judged.select("doc_id", "path", "number", F.sha2("candidate", 256).alias("candidate_sha256"),
                         F.col("length").cast("int").alias("length"),
                         vector_to_array("probability")[1].alias("probability")).withColumn(
        "is_secret", F.col("probability") >= threshold)
