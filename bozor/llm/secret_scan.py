"""Secrets in texts: regular expressions behind a trigram index.

From each rule's expression a Boolean query over trigrams is derived: strings
that every match must contain, cut into runs of three characters. An inverted
index lists, for each trigram that some query asks for, the documents that hold
it. Intersecting these postings leaves few candidates, on which the expressions
run. A rule whose matches need no fixed trigram runs on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.llm.quality_rules import held_once
from bozor.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` has at least ``least`` characters; ``base`` rules enter the digest."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = False


RULES = [
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, base=True),
    Rule("hex", r"[0-9a-f]{16,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
]

MOST_STRINGS = 64

# A query is a list of clauses that must all hold; a clause is a list of trigram sets, one of which must be present.
Query = list[list[frozenset[str]]]


def _strings(part) -> set[str] | None:
    """All strings that a part of an expression can match, or None if they are too many to list."""
    found = {""}
    for op, value in part:
        op = str(op)
        if op == "LITERAL":
            own = {chr(value).lower()}
        elif op == "SUBPATTERN":
            own = _strings(value[3])
        elif op == "BRANCH":
            each = [_strings(x) for x in value[1]]
            own = None if None in each else set().union(*each)
        elif op == "MAX_REPEAT" and (value[0], value[1]) == (0, 1):
            own = _strings(value[2])
            own = None if own is None else own | {""}
        else:
            own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must hold to match ``pattern``. Empty if none are certain."""
    clauses: Query = []
    held = {""}

    def close() -> None:
        if min(map(len, held)) >= 3:
            clauses.append(sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in held}, key=sorted))

    for part in re._parser.parse(pattern):  # the standard library's own reading of the expression
        own = _strings([part])
        if own is None or len(held) * len(own) > MOST_STRINGS:
            close()
            held = own or {""}
        else:
            held = {a + b for a in held for b in own}
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, text_key) of the given trigrams over whole texts in lower case."""
    present = held_once(
        F.lower(F.col("text")),
        lambda t: F.filter(F.array(*[F.lit(x) for x in trigrams]), lambda x: F.contains(t, x)),
    )
    return docs.select("text_key", F.explode(present).alias("trigram"))


def rule_candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(text_key, rules): the kinds whose trigram queries a document's postings satisfy."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    if not trigrams:
        return docs.select("text_key", F.array().cast("array<string>").alias("rules")).limit(0)
    # A document is in the intersection of some trigrams' postings if its postings name all of them.
    has = lambda t: F.max(F.col("trigram") == t)
    flags = (
        trigram_postings(docs, trigrams)
        .groupBy("text_key")
        .agg(*[has(t).alias(f"t{i}") for i, t in enumerate(trigrams)])
    )
    flag = lambda t: F.col(f"t{trigrams.index(t)}")
    fits = lambda q: reduce(and_, [reduce(or_, [reduce(and_, map(flag, sorted(o))) for o in clause]) for clause in q])
    kinds = F.array_compact(F.array(*[F.when(fits(q), F.lit(k)) for k, q in queries.items()]))
    return flags.select("text_key", kinds.alias("rules")).where(F.size("rules") > 0)


def match_spans(text: Column, rule: Rule) -> Column:
    """An array of (start, end, kind) in code points: what the expression finds from left to right."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.struct(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gaps"),
        F.transform(found, F.length).alias("lengths"),
        F.transform(sized, F.length).alias("sized"),
    )

    def placed(p: Column) -> Column:
        """The k-th match starts after the first k gaps and the matches between them."""
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string>>").alias("spans"))

        def step(held: Column, k: Column) -> Column:
            begin = held["at"] + p["gaps"][k]
            end = begin + p["lengths"][k]
            span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            own = F.when(p["sized"][k] >= rule.least, F.array(span)).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string>>"))
            return F.struct(end.alias("at"), F.concat(held["spans"], own).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(p["lengths"]) - 1), start, step, lambda held: held["spans"])

    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return F.when(F.regexp_like(text, pattern), held_once(parts, placed)).otherwise(none)


def _ranked(rank: int):
    """Put a rule's place in the list behind ``start``, so that spans sort by start, then rule."""
    return lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")
    )


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text): matches of all rules by start, then rule order.

    ``spans`` is an array of (start, rank, end, kind), in code points, end
    exclusive. Null and empty texts have none. Repeated rows each give a row;
    other columns are not read.
    """
    rules = RULES if rules is None else rules
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Rows without a doc_id still spread over all tasks. Should two keys be equal, both texts are candidates.
    texts = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    joined = texts.join(rule_candidates(texts, rules), "text_key", "left")
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = []
    for rank, rule in enumerate(rules):
        spans = match_spans(F.col("text"), rule)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("rules", rule.kind), spans).otherwise(none)
        found.append(F.transform(spans, _ranked(rank)))
    return joined.select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every stored document: counts and digest of the base rules' matches, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")))
    base = [r.kind for r in RULES if r.base]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
