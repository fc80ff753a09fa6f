"""Find secrets with patterns, behind an inverted index of trigrams.

A pattern that must contain certain three-letter sequences can only match texts that have them.
``trigram_query`` derives that condition from the pattern itself: alternatives, each a set of
trigrams that all have to occur. Posting lists (trigram, document) are built for the trigrams that
any pattern needs, then intersected per document; only documents that meet a pattern's condition
are searched with it. Patterns without such trigrams search every text. All steps are Spark
expressions.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of ``group`` in a match."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Line breaks and white space around the lines of a key, also as escapes inside a quoted string.
_BREAK = r"(?:[\x20\t\r\n]|\\[rnt])*+"
#: A private key from its first line to its last; without a last line, to the end of its headers and
#: base64 lines. A short piece of base64 counts if it is padded or ends its line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----|"
    rf"(?:{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+"
    rf"(?:{_BREAK}[A-Za-z0-9+/=]{{24,}}+)*+"
    rf"(?:{_BREAK}[A-Za-z0-9+/]++(?:={{1,2}}|(?=[\x20\t]*(?:[\r\n\\\"']|$))))?+)"
)

#: In order of precedence among spans that start at one place.
RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6, 2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    # A run of 24 or more is the same as a run whose length is then checked, and quicker to find.
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains in full.

    An empty alternative means that the pattern has none to offer and must scan everything.
    Follows literal runs through groups and alternatives; whatever else comes ends a run.
    """
    runs = _literal_runs(re._parser.parse(pattern))
    ways = list(dict.fromkeys(
        frozenset(run[i : i + 3].lower() for run in line for i in range(len(run) - 2))
        for line in runs
    ))
    # A text that has all of a larger alternative has the smaller one too.
    return [way for way in ways if not any(other < way for other in ways)]


def _literal_runs(parsed) -> list[tuple[str, ...]]:
    """For each way through a parsed pattern, the literal runs on it."""
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [(chr(value),)]
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            more = [(chr(letter),) for _, letter in value]
        elif name == "SUBPATTERN":
            more = _literal_runs(value[-1])
        elif name == "BRANCH":
            more = [way for branch in value[1] for way in _literal_runs(branch)]
        elif name == "MAX_REPEAT" and value[1] == 1:
            more = [("",), *_literal_runs(value[2])] if value[0] == 0 else _literal_runs(value[2])
        elif name in ("ASSERT", "ASSERT_NOT", "AT"):
            continue
        else:
            more = [("", "")]
        if len(ways) * len(more) > 64:
            more = [("", "")]
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in itertools.product(ways, more)]
    return ways


def matches(text: Column, rule: SecretRule) -> Column:
    """Array of (start, end) of the rule's matches in code points, leftmost first, end exclusive.

    Splitting at the pattern gives the gaps between matches, so positions are running lengths.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    steps = F.zip_with(
        F.slice(gaps, 1, F.size(found)), F.arrays_zip(found.alias("m"), checked.alias("c")),
        lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.length(hit["m"]).alias("size"),
            (F.length(hit["c"]) >= rule.least).alias("good"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(
        steps, start,
        lambda done, step: F.struct(
            (done["at"] + step["gap"] + step["size"]).alias("at"),
            F.when(step["good"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + step["gap"]).alias("start"),
                (done["at"] + step["gap"] + step["size"]).alias("end"),
            )))).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists (trigram, doc_id) of the given trigrams, letters in either case."""
    wanted = F.array(*map(F.lit, trigrams))
    # The outer step lowers each text once; the inner one then looks for every trigram.
    found = F.element_at(
        F.transform(F.array(F.lower("text")), lambda low: F.filter(wanted, lambda t: F.contains(low, t))), 1
    )
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, text, spans and the columns ``carry``.

    ``spans`` is an array of (start, kind_no, kind, end).

    Spans are sorted by start, then by the order of ``rules``; those of different kinds may
    overlap. A null text counts as empty and has none. Rows with equal doc_id share the trigrams
    of all of them, which only adds searches. A null doc_id is searched with every pattern.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carry)
    queries = [trigram_query(rule.pattern) for rule in rules]
    indexed = [i for i, ways in enumerate(queries) if all(ways)]
    needed = sorted({t for i in indexed for way in queries[i] for t in way})

    def passes(number: int) -> Column:
        ways = F.array(*[F.array(*map(F.lit, sorted(way))) for way in queries[number]])
        return F.exists(ways, lambda way: F.size(F.array_except(way, "seen")) == 0)

    # Intersecting posting lists: each document's trigrams, at most the few that patterns need.
    candidates = (
        trigram_postings(docs, needed)
        .groupBy("doc_id").agg(F.collect_set("trigram").alias("seen"))
        .where(F.greatest(F.lit(False), *map(passes, indexed)))
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def spans_of(number: int, rule: SecretRule) -> Column:
        wanted = F.rlike("text", F.lit(rule.pattern))
        if number in indexed:
            wanted = (F.col("doc_id").isNull() | F.coalesce(passes(number), F.lit(False))) & wanted
        spans = F.when(wanted, matches(F.col("text"), rule)).otherwise(none)
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind_no"),
            F.lit(rule.kind).alias("kind"), s["end"].alias("end"),
        ))

    spans = [spans_of(number, rule) for number, rule in enumerate(rules)]
    return docs.join(candidates, "doc_id", "left").select(
        "doc_id", "text", F.array_sort(F.concat(*spans)).alias("spans"), *carry
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[secret]``; overlapping spans become one."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(
        spans, state,
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"),
        )).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(acc["parts"], F.array(
                F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("[secret]")
            )).alias("parts"),
        )),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    )
