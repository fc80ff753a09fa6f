"""Similarity join of documents on their word n-grams, partitioned vertically.

All n-grams that several documents share stand in one global order, rare ones first. The order is
cut into fragments of about equal weight, and with it every document's set into segments. How much
two documents overlap is counted fragment by fragment, each count by itself, and summed per pair: no
task ever holds a whole set, and a pair's work is spread over the fragments.

Documents with one set are one node. A node with too many n-grams of its own can't be similar to any
other and leaves first; a part of all n-grams is enough to tell for most. Of the others, those that start a
segment with the same n-gram are compared with one of them only. Pairs that still lie in different components
are then found without loss by the starts of their sets.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.components import connected_components
from yearpanel.llm.corpora import per_text, stored
from yearpanel.llm.near_dedup import WordHashes, shingles

FRAGMENTS = 16
#: Share of all n-grams, by their hashes, that first tells which documents stand alone.
FIRST_SHARE = 1 / 3
#: Ratio between the bounds of a class of set sizes.
SIZE_STEP = 1.05


def own_grams(sets: DataFrame, grams: str) -> DataFrame:
    """Per ``node`` of ``sets``, how many n-grams of the array ``grams`` no other node has."""
    return (
        sets.select("node", F.explode(grams).alias("gram"))
        .groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
        .groupBy("node").agg(F.count("*").alias("own"))
    )


def in_company(sets: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """Those ``sets`` that can be similar to another one, given how many n-grams are their ``own``.

    Such an n-gram is in no intersection, but in each union of that set.
    """
    enough = 100 * (F.col("size") - F.coalesce("own", F.lit(0))) >= percent * F.col("size")
    return sets.join(own, "node", "left").where(enough).drop("own")


def cut_into_segments(sets: DataFrame) -> DataFrame:
    """Each node's segments: node, size, fragment, grams (in order), before, in_all and weight.

    before counts the node's shared n-grams in earlier fragments, in_all those in any fragment.
    weight is what the node has in common with all others together.
    """
    grams = sets.select("node", "size", F.explode("grams").alias("gram"))
    # N-grams are ordered by classes of their frequency, then by hash.
    shared = stored(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "rarity", F.floor(4 * F.log2("n")).cast("int")
    ), "shared")
    weights = shared.groupBy("rarity").agg(F.sum("n").alias("weight"))
    upto = Window.orderBy("rarity")  # some hundred rows: one for each class
    place = lambda sum_: F.floor(sum_ * FRAGMENTS / (F.sum("weight").over(Window.partitionBy()) + 1)).cast("int")
    weights = weights.select(
        "rarity", place(F.sum("weight").over(upto) - F.col("weight")).alias("first"), place(F.sum("weight").over(upto)).alias("last")
    )
    along = F.col("gram") / F.lit(2.0**64) + 0.5
    fragment = F.col("first") + F.least(F.floor(along * (F.col("last") - F.col("first") + 1)), F.col("last") - F.col("first"))
    placed = shared.join(F.broadcast(weights), "rarity").select(
        "gram", "rarity", "n", fragment.cast("int").alias("fragment")
    )
    segments = grams.join(placed, "gram").groupBy("node", "size", "fragment").agg(
        F.sort_array(F.collect_list(F.struct("rarity", "gram"))).alias("grams"), F.sum("n").alias("weight")
    ).withColumn("grams", F.col("grams.gram"))
    node = Window.partitionBy("node")
    return segments.select(
        "node", "size", "fragment", "grams",
        (F.sum(F.size("grams")).over(node.orderBy("fragment")) - F.size("grams")).alias("before"),
        F.sum(F.size("grams")).over(node).alias("in_all"), F.sum("weight").over(node).alias("weight"),
    )


def similar_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose overlaps, counted per fragment and summed, make them similar."""
    side = lambda name: segments.select(
        F.col("node").alias(name), "fragment", F.col("grams").alias(f"grams_{name}"), F.col("size").alias(f"size_{name}")
    )
    partial = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")
    )
    summed = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return summed.where(100 * F.col("common") >= percent * union).select("a", "b")


def pairs_with_hubs(segments: DataFrame) -> DataFrame:
    """Pairs of a node and the hub of those that start a segment with the same n-gram.

    The hub is the one that has most in common with all others, likely the origin of copies.
    """
    starts = segments.select("node", "weight", F.element_at("grams", 1).alias("start"))
    hubs = starts.groupBy("start").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("hub"))
    return starts.join(hubs, "start").where("node != hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")
    ).distinct()


def pairs_apart(segments: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes in different components that may be similar.

    Sets that share i n-grams have their first common one, in the global order, before the last i - 1
    of each. The larger the partner, the more must be common and the shorter is that start; partners
    are therefore sought by classes of their size. Nodes that share an n-gram mostly are of one
    component by now: only the others look for partners.
    """
    share = percent / 100
    size = F.col("size")
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZE_STEP)) + 1e-9)
    least = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("partner")) * (1 - 1e-6), share * size)
    needed = F.ceil(share / (1 + share) * (size + least) - 1e-6)
    length = (F.col("in_all") - needed + 1 - F.col("before")).cast("int")
    starts = stored(
        segments.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        .withColumn("own", size_class(size))
        .withColumn("partner", F.explode(F.sequence(size_class(share * size), size_class(size / share))))
        .withColumn("length", length).where("length > 0")
        .select("*", F.posexplode(F.slice("grams", F.lit(1), F.col("length"))).alias("at", "gram"))
        .select(
            F.xxhash64(F.least("own", "partner"), F.greatest("own", "partner"), "gram").alias("key"), "own", "partner",
            "node", "component", "size", (F.col("in_all") - F.col("before") - F.col("at")).alias("left"),
        ), "starts",
    )
    main = stored(starts.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max_by("component", "n").alias("main"), F.count("*").alias("components")
    ).where("components > 1").select("key", "main"), "meeting_keys")
    meeting = stored(starts.join(main, "key"), "meeting")
    side = lambda rows, name, own, partner: rows.select(
        "key", F.col(own).alias("class_a"), F.col(partner).alias("class_b"),
        *[F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "size", "left")],
    )
    seeking = side(meeting.where("component != main"), "a", "own", "partner")
    pairs = seeking.join(side(meeting, "b", "partner", "own"), ["key", "class_a", "class_b"]).where(
        (F.col("component_a") != F.col("component_b"))
        & (F.least("left_a", "left_b") * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b")))
    )
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def join_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked when their sets of five-word shingles, A-Z counted as a-z, have a Jaccard
    similarity of ``percent`` or more. component_id is the smallest doc_id that links reach. A text of
    fewer than five words is one shingle; null texts and texts without words are linked with nothing.
    Rows with one doc_id count as one document; rows without doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    hashes = WordHashes()
    bound = np.int64(-(2**63) + int(FIRST_SHARE * 2**64))

    def sketch(text: str | None) -> tuple:
        values = shingles(text, hashes).view(np.int64)
        mark = xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None
        return len(values), mark, values[values < bound]

    marked = stored(per_text(docs, ["doc_id"], sketch, "n_shingles long, mark binary, first array<long>"), "marked")
    nodes = stored(
        marked.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size")), "nodes"
    )
    # Copies need no merging for this: they count as one under the hash of their mark.
    by_mark = F.xxhash64("mark").alias("node")
    members = stored(
        in_company(nodes.select("id", "size", by_mark), own_grams(marked.select(by_mark, "first"), "first"), percent)
        .select(F.col("id").alias("node"), "size"), "members",
    )
    whole = per_text(
        members.join(docs, F.col("node") == F.col("doc_id")), ["node", "size"],
        lambda text: (shingles(text, hashes).view(np.int64),), "grams array<long>",
    ).where(F.size("grams") == F.col("size"))
    sets = stored(whole, "sets")
    # Repeated rows of one doc_id go here, where the sets are dealt by node anyway.
    sets = stored(in_company(sets, own_grams(sets, "grams"), percent).dropDuplicates(["node"]), "linkable")
    segments = stored(cut_into_segments(sets), "segments")

    links = stored(similar_pairs(pairs_with_hubs(segments), segments, percent), "links")
    component = connected_components(links)
    more = stored(similar_pairs(pairs_apart(segments, component, percent), segments, percent), "more_links")
    if not more.isEmpty():
        component = connected_components(links.union(more))
    found = nodes.join(component, F.col("id") == F.col("node"), "left").select("mark", F.coalesce("component", "id").alias("component"))
    return marked.join(found, "mark", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
