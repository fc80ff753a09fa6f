"""What each filter of a chain removes, in every order the filters could be applied in.

Filters on single texts are judged where the texts lie. The filter on repeated texts needs other
documents: a counting Bloom filter over all texts first clears those that occur only once, and only
the texts that may repeat are shuffled and compared in full. Every document then is a set of failed
filters, and counts per such set answer for all orders at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.corpora import per_text, split_words, stored

UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Characters of markup and templates rather than prose.
MARKUP = set("#$%&*|")

#: A filter's letter, and whether a text with the given words fails it.
TEXT_FILTERS: Mapping[str, Callable[[str, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * (len(data := text.encode()) - len(data.translate(None, UPPER))) > 10 * len(text),
    "D": lambda text, words: not MARKUP.isdisjoint(text),
}
#: Letter of the filter on texts that a smaller doc_id has too.
REPEATED = "E"

#: Counters of the Bloom filter for each text. A unique text seems repeated once in about 250 times.
COUNTERS = 32
#: Most counters above one (8 bytes each) that are sent to every task.
MOST_SENT = 4_000_000


def counters_of(mark: Column, size: int) -> list[Column]:
    """The two counters that belong to a text's hash."""
    return [F.pmod(mark, F.lit(size)), F.pmod(F.xxhash64(mark, F.lit(size)), F.lit(size))]


def crowded_counters(marks: DataFrame, size: int) -> DataFrame:
    """Counters that more than one text raised: each task's own counts, then their sums."""
    raised = marks.select(F.explode(F.array(*counters_of(F.col("mark"), size))).alias("counter"))
    return raised.groupBy("counter").agg(F.count("*").alias("n")).where("n > 1").select("counter")


def with_possible(df: DataFrame, crowded: DataFrame | None, size: int) -> DataFrame:
    """Add ``possible``: false where a counter of the text's ``mark`` proves that it is unique."""
    if crowded is None:
        return df.withColumn("possible", F.lit(True))
    seen = []
    for number, counter in enumerate(counters_of(F.col("mark"), size)):
        name = f"crowded_{number}"
        df = df.join(F.broadcast(crowded.select(F.col("counter").alias(name))), counter == F.col(name), "left")
        seen.append(name)
    possible = F.col(seen[0]).isNotNull() & F.col(seen[1]).isNotNull()
    return df.withColumn("possible", possible).drop(*seen)


def failed_filters(docs: DataFrame, filters: Mapping[str, Callable] = TEXT_FILTERS) -> DataFrame:
    """doc_id, part and ``fails``, the letters of all filters that the document fails."""
    texts = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("mark", F.xxhash64("text"))

    def judge(text: str) -> tuple[str]:
        words = split_words(text)
        return ("".join(letter for letter, fails in filters.items() if fails(text, words)),)

    judged = stored(per_text(texts, ["doc_id", "part", "mark"], judge, "own string"), "judged")
    size = max(64, COUNTERS * judged.count())
    crowded = stored(crowded_counters(judged, size), "crowded")
    if crowded.count() > MOST_SENT:
        crowded = None  # too many to send: then every text is compared, with the same result
    first = with_possible(texts, crowded, size).where("possible").groupBy("text").agg(
        F.min("doc_id").alias("first_id")
    ).select("first_id", F.xxhash64("text").alias("first_mark"))
    found = with_possible(judged, crowded, size).join(
        first, (F.col("doc_id") == F.col("first_id")) & (F.col("mark") == F.col("first_mark")), "left"
    )
    repeated = F.col("possible") & F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return found.select(
        "doc_id", "part", F.concat("own", F.when(repeated, F.lit(REPEATED)).otherwise("")).alias("fails")
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Callable] = TEXT_FILTERS
) -> DataFrame:
    """One row per part (lang), order of the filters and step, with what happens at that step.

    ``filters`` maps single letters to conditions of failure; the filter on repeated texts joins
    them as ``E``. Counts are documents of the part: kept after the step, removed at it, redundant
    (they fail its filter but were removed earlier), unique_fails (they fail no other filter),
    good_lost and toxic_lost (removed here, though ``labels`` has quality 1, or toxic 1), and
    shapley, what the filter removes summed over all orders.

    A null text is empty and a null lang is ''. Of repeated texts the smallest doc_id passes; rows
    that share it all do, and a row without doc_id repeats nothing. A document with several labels
    counts as good, or toxic, if any of them says so. No documents give no rows.
    """
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    failed = failed_filters(docs, filters)
    counts = failed.join(marked, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    letters = [*filters, REPEATED]
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))
    ).withColumns({
        "here": F.expr("contains(fails, substring(filter_order, step, 1))"),
        "before": F.expr("translate(substring(filter_order, 1, step - 1), fails, '') != substring(filter_order, 1, step - 1)"),
    })
    here, before = F.col("here"), F.col("before")

    def total(condition: Column, of: str | Column = "n") -> Column:
        of = F.col(of) if isinstance(of, str) else of
        return F.sum(F.when(condition, of).otherwise(0)).cast("long")

    # A document that fails s filters is removed by each of them in one of s orders.
    share = F.lit(factorial(len(letters))) / F.greatest(F.length("fails"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~here & ~before).alias("kept"),
        total(here & ~before).alias("removed"),
        total(here & before).alias("redundant"),
        total(here & (F.length("fails") == 1)).alias("unique_fails"),
        total(here & ~before, "good").alias("good_lost"),
        total(here & ~before, "toxic").alias("toxic_lost"),
        total(here, F.col("n") * share.cast("long")).alias("shapley"),
    )
