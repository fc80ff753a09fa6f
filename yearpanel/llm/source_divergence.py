"""How far the sources of each language differ in their words, and which words set a source apart.

Every source gives each word of its language's vocabulary a smoothed rate in parts per billion. Two
sources differ by the sum of (p - q)**2 / (p + q) over the whole vocabulary, rounded down word by word.

Most words are absent from most sources, so the sum is built row by row as in a sparse matrix
product. A source first gets the sums that hold if no other source had any of its words. Then it
walks the other sources of each of its words and corrects their places in one dense row. No pair of
postings is ever written out. Words are dealt into shards, whose rows are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.corpora import stored

#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 300_000
#: Postings of a shard, and cells of the rows that one task fills.
SHARD_POSTINGS = 1_000_000
BLOCK_CELLS = 4_000_000

# Letters are A-Z, a-z and everything beyond ASCII; all other bytes part terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, with A-Z as a-z."""
    return (text or "").encode().translate(_LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it), added up per task.

    Every group also gives a row with a null term, so that groups without terms are not lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                seen = docs[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * (len(found) + 1), pa.string()), pa.array([source] * (len(found) + 1), pa.string()),
                    pa.array([None, *found], pa.binary()), pa.array([0, *found.values()], pa.int64()),
                    pa.array([0, *(seen[term] for term in found)], pa.int64()),
                ], names=["lang", "source", "term", "n", "docs"])
            counts.clear()
            docs.clear()

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                lang, source, text = (value.as_py() for value in row)
                terms = terms_of(text)
                counts[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from held()
        yield from held()

    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")], "text")
    found = texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def rates(counts: np.ndarray, sizes: np.ndarray, vocabulary: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (size + 2 * vocabulary)), exactly.

    Long division by three digits at a time keeps all steps within 64 bits.
    """
    left, whole = counts + 2, sizes + 2 * vocabulary
    result = np.zeros(np.broadcast(left, whole).shape, np.int64)
    for _ in range(3):
        left = left * 1000
        result = result * 1000 + left // whole
        left = left % whole
    return result + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What one term adds to the difference of two sources."""
    return (p - q) ** 2 // (p + q)


def _peer_rows(who, term, p, zero, n_terms: int, chosen: range) -> Iterator[np.ndarray]:
    """For each ``chosen`` source, its dense row of differences to all sources over a shard's terms.

    The difference of two sources is the sum of their places in each other's rows. Postings are
    given by source (``who``), ``term`` and rate ``p``; ``zero`` is each source's rate of absent terms.
    """
    by_term = np.argsort(term, kind="stable")
    term_ends = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    by_source = np.argsort(who, kind="stable")
    source_ends = np.searchsorted(who[by_source], np.arange(len(zero) + 1))
    has = np.diff(source_ends)
    for g in chosen:
        own = by_source[source_ends[g] : source_ends[g + 1]]
        # As if no peer had any of the source's terms; equal rates are taken together.
        values, times = np.unique(p[own], return_counts=True)
        row = np.zeros(len(zero), np.int64)
        for value, count in zip(values, times, strict=True):
            row += count * gaps(value, zero)
        # Terms of neither, once for each pair; terms of both are taken off twice here and come back below.
        later = np.arange(len(zero)) > g
        row += np.where(later, (n_terms - has[g] - has) * gaps(zero[g], zero), 0)
        # Scatter the source's terms over the sources that share them.
        starts, lengths = term_ends[term[own]], np.diff(term_ends)[term[own]]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        met = by_term[np.repeat(starts, lengths) + steps]
        mine = np.repeat(p[own], lengths)
        theirs, peer = p[met], who[met]
        right = gaps(mine, theirs) - gaps(mine, zero[peer]) - gaps(zero[g], theirs) + gaps(zero[g], zero[peer])
        np.add.at(row, peer, np.where(peer > g, right, 0))
        row[g] = 0
        yield row


def _compare_shard(top: int):
    """Function for one shard's sources and postings: parts of pairs' sums, and candidate terms."""
    def compare(groups: pa.Table, postings: pa.Table) -> pa.Table:
        groups = groups.sort_by("source").combine_chunks()
        names = groups["source"].combine_chunks()
        lang, block, blocks, vocabulary, total = (
            groups[name][0].as_py() for name in ("lang", "block", "blocks", "vocabulary", "total"))
        chosen = range(block, len(names), blocks)
        tables = []

        def add(part: str, sources: np.ndarray, items: pa.Array, values: np.ndarray) -> None:
            n = len(values)
            tables.append(pa.table({
                "lang": pa.array([lang] * n, pa.string()), "source": names.take(pa.array(sources)),
                "part": pa.array([part] * n, pa.string()), "item": items.cast(pa.binary()), "value": pa.array(values, pa.int64()),
            }))

        every = np.arange(len(names))
        if not vocabulary:
            for g in chosen:
                others = every[every != g]
                add("pair", np.full(len(others), g), names.take(pa.array(others)), np.zeros(len(others), np.int64))
        else:
            sizes = groups["size"].to_numpy()
            who = pc.index_in(postings["source"].combine_chunks(), names).to_numpy().astype(np.int64)
            words = postings["term"].combine_chunks().dictionary_encode()
            term = words.indices.to_numpy().astype(np.int64)
            p = rates(postings["n"].to_numpy(), sizes[who], vocabulary)
            zero = rates(np.zeros(len(names), np.int64), sizes, vocabulary)
            for g, row in zip(chosen, _peer_rows(who, term, p, zero, len(words.dictionary), chosen), strict=True):
                others = every[every != g]
                add("pair", np.full(len(others), g), names.take(pa.array(others)), row[others])
            q = rates(postings["in_lang"].to_numpy(), np.array(total), vocabulary)
            telling = np.flatnonzero((p > q) & (who % blocks == block))
            ranked = pa.table({
                "who": who[telling], "value": gaps(p, q)[telling], "term": postings["term"].combine_chunks().take(pa.array(telling)),
            }).sort_by([("who", "ascending"), ("value", "descending"), ("term", "ascending")])
            source = ranked["who"].to_numpy()
            first = np.arange(len(source)) - np.searchsorted(source, source) < top
            add("term", source[first], ranked["term"].combine_chunks().filter(pa.array(first)), ranked["value"].to_numpy()[first])
        return pa.concat_tables(tables)

    return compare


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Differences between the sources of each language: lang, source, part, item, value and rank.

    Part ``pair`` has one row for each other source (item) of the language, the most different
    first. Part ``term`` has the ``top`` terms that the source uses more than its language does. Only
    terms in at least ``least_docs`` documents of the language count.

    Null text, lang and source count as empty. A source without terms still is compared; a language
    with a single source has no pairs, and one without frequent terms has pairs of value 0. Ties go to
    the smaller item by its UTF-8 bytes. No documents give no rows.
    """
    counts = stored(count_terms(docs), "terms")
    together = Window.partitionBy("lang", "term")
    postings = stored(
        counts.where("term is not null").select(
            "lang", "source", "term", "n", F.sum("n").over(together).alias("in_lang"),
            F.sum("docs").over(together).alias("in_docs"),
            (F.row_number().over(together.orderBy("source")) == 1).cast("int").alias("opens"),
        ).where(F.col("in_docs") >= least_docs).drop("in_docs"), "postings",
    )
    used = postings.groupBy("lang", "source").agg(
        F.sum("n").alias("size"), F.sum("opens").alias("opened"), F.count("*").alias("held")
    )
    lang = Window.partitionBy("lang")
    whole = lambda name: F.coalesce(F.sum(name).over(lang), F.lit(0))
    parts = lambda cells, most: F.greatest(F.ceil(cells / most), F.lit(1)).cast("int")
    groups = stored(
        counts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").select(
            "lang", "source", F.coalesce("size", F.lit(0)).alias("size"), whole("size").alias("total"),
            whole("opened").alias("vocabulary"), parts(whole("held"), SHARD_POSTINGS).alias("shards"),
            parts(F.pow(F.count("*").over(lang), F.lit(2)), BLOCK_CELLS).alias("blocks"),
        ), "groups",
    )
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    dealt = postings.join(groups.select("lang", "shards", "blocks").distinct(), "lang").withColumn(
        "shard", F.pmod(F.xxhash64("term"), "shards").cast("int")
    ).withColumn("block", numbers("blocks"))
    place = ["lang", "shard", "block"]
    found = stored(
        groups.withColumn("shard", numbers("shards")).withColumn("block", numbers("blocks")).groupBy(*place).cogroup(
            dealt.select(*place, "source", "term", "n", "in_lang").groupBy(*place)
        ).applyInArrow(_compare_shard(top), "lang string, source string, part string, item binary, value long"),
        "compared",
    )
    pairs = found.where("part = 'pair'").withColumn("item", F.col("item").cast("string")).groupBy(
        "lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")
    ).agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = pairs.select("lang", "value", F.inline(both)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = found.where("part = 'term'").withColumn("item", F.col("item").cast("string"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.unionByName(terms).withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top)
    )
