"""Near-duplicate documents by compressed MinHash registers, banding and exact verification.

A document is its set of five-word shingles. Each of 128 registers keeps the smallest of its own
hashes of that set, stored as the number of leading zeros and a few bits of mantissa: 16 bits that
keep the order of the hashes. Documents that agree in all registers of a band become candidates.
An estimate of their similarity, corrected for registers that agree by chance, drops the unlikely
ones; the full sets decide the rest.

Documents with the same set are one node, so copies never pair up. A node with more shingles of its
own than the threshold allows can't be linked and leaves the search. Within a band's group, the other nodes
are compared with one of them, the hub, that likely is the origin of the others; only nodes that are still
in different components then meet each other.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.components import connected_components
from yearpanel.llm.corpora import per_text, stored

SHINGLE_WORDS = 5
REGISTERS = 128
#: Registers per band. At a similarity of 0.75, all 32 bands miss a pair 5 times in a million.
BAND = 4
MANTISSA_BITS = 10
#: Ratio between the bounds of a class of set sizes.
SIZE_STEP = 1.1
#: Standard errors that an estimate may lie below the threshold before its pair is dropped.
SLACK = 4.0

_draw = np.random.default_rng(20_240_501)
_MULTIPLIERS = _draw.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _draw.integers(0, 2**63, REGISTERS, np.uint64)
_PLACES = _draw.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered because words repeat."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z.

    A text of fewer words than a shingle has them all as one; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    last = len(words) - width + 1
    mixed = np.full(last, width, np.uint64)
    for place in range(width):
        mixed += values[place : place + last] * _PLACES[place]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def registers(values: np.ndarray) -> np.ndarray:
    """Per register, leading zeros and mantissa of the smallest hash; larger codes, larger hash."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(values), 2048):
        part = values[start : start + 2048]
        least = np.minimum(least, ((part ^ _MASKS[:, None]) * _MULTIPLIERS[:, None]).min(axis=1))
    # frexp gives least = m * 2**e with m in [0.5, 1): 64 - e leading zeros, then the mantissa.
    m, e = np.frexp(least.astype(float))
    mantissa = np.minimum((m * 2 - 1) * 2**MANTISSA_BITS, 2**MANTISSA_BITS - 1).astype(np.int64)
    return ((np.maximum(e, 34) - 34) * 2**MANTISSA_BITS + mantissa - 2**15).astype(np.int16)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, mark (digest of the set) and registers; the last two null if empty."""
    hashes = WordHashes()

    def sketch(text: str | None) -> tuple:
        values = shingles(text, hashes)
        if not len(values):
            return 0, None, None
        return len(values), xxhash.xxh3_128_digest(values.tobytes()), registers(values).tolist()

    return per_text(docs, ["doc_id"], sketch, "n_shingles long, mark binary, registers array<smallint>")


def estimated_similarity(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Jaccard similarity from two register arrays, less the agreement expected by chance.

    Registers of unrelated sets fall into one cell with a probability of about
    0.72 * |a| * |b| / (|a| + |b|)**2 / 2**MANTISSA_BITS.
    """
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / REGISTERS
    chance = 0.72 * size_a * size_b / F.pow(size_a + size_b, F.lit(2)) / 2**MANTISSA_BITS
    return (equal - chance) / (1 - chance)


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets are at least ``threshold`` similar."""
    side = lambda name: sets.select(*[F.col(c).alias(f"{c}_{name}") for c in sets.columns])
    joined = pairs.join(side("a"), F.col("a") == F.col("node_a")).join(side("b"), F.col("b") == F.col("node_b"))
    sizes = F.col("n_shingles_a"), F.col("n_shingles_b")
    error = (threshold * (1 - threshold) / REGISTERS) ** 0.5
    likely = estimated_similarity(F.col("registers_a"), F.col("registers_b"), *sizes) >= threshold - SLACK * error
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = F.when(
        (F.least(*sizes) >= threshold * F.greatest(*sizes)) & likely,
        shared >= threshold * (sizes[0] + sizes[1] - shared),
    )
    return joined.where(similar).select("a", "b").distinct()


def linkable(sets: DataFrame, threshold: float) -> DataFrame:
    """Those ``sets`` that can be similar to another one.

    Shingles that only one set holds count in a union but in no intersection, so they bound every
    similarity of that set. Copies of one passage in otherwise different texts end here.
    """
    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
        .groupBy("node").agg(F.count("*").alias("n_own"))
    )
    n_common = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    return sets.join(own, "node", "left").where(n_common >= threshold * F.col("n_shingles")).drop("n_own")


def _with_another_hub(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of nodes with the main one outside their hub's component."""
    main = placed.groupBy("band").agg(F.max_by("component", F.col("node") == F.col("hub")).alias("settled"))
    apart = placed.join(main, "band").where("component != settled")
    other = apart.groupBy("band").agg(
        F.max_by(F.struct("node", "component"), F.struct("weight", -F.col("node"))).alias("other")
    )
    return placed.join(other, "band").where("component != other.component and node != hub").select(
        F.col("node").alias("a"), F.col("other.node").alias("b")
    )


def _with_each_other(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a node outside its hub's component and any other that can be similar enough.

    No such pair is missed: with all shingles in one order, rarest first, two sets that share i
    shingles have their first common one before the last i - 1 of each. So only the start of each
    set is joined. It is shorter the larger the partner, as a similarity of ``threshold`` then takes
    more common shingles; partners are therefore sought by classes of their size. Shingles of one
    node alone are left out first.
    """
    main = placed.groupBy("band").agg(F.max_by("component", F.col("node") == F.col("hub")).alias("settled"))
    loose = placed.join(main, "band").where("component != settled").select("node").distinct()
    shingle = placed.select("node").distinct().join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    shared = shingle.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    listed = shingle.join(shared, "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common")
    ).join(placed.select("node", "component").distinct(), "node").join(sets.select("node", "n_shingles"), "node")

    size, n_common = F.col("n_shingles"), F.size("common")
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZE_STEP)) + 1e-9)
    # An intersection of i makes a similarity of i / (both sizes - i).
    least = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("partner")) * (1 - 1e-6), threshold * size)
    needed = F.ceil(threshold / (1 + threshold) * (size + least) - 1e-6)
    starts = stored(
        listed.withColumn("own", size_class(size)).withColumn(
            "partner", F.explode(F.sequence(size_class(threshold * size), size_class(size / threshold)))
        ).withColumn("start", F.slice("common", 1, F.greatest(n_common - needed + 1, F.lit(0)).cast("int"))).select(
            "node", "component", "n_shingles", "own", "partner", n_common.alias("n_common"), F.posexplode("start").alias("at", "s")
        ).select("node", "component", "n_shingles", "own", "partner", (F.col("n_common") - F.col("at")).alias("left"), "s.shingle"),
        "starts",
    )
    side = lambda rows, name, own, partner: rows.select(
        F.xxhash64(own, partner, "shingle").alias("key"), F.col("node").alias(name), F.col("component").alias(f"of_{name}"),
        F.col("n_shingles").alias(f"size_{name}"), F.col("left").alias(f"left_{name}"),
    )
    left, right = side(starts.join(loose, "node"), "a", "own", "partner"), side(starts, "b", "partner", "own")
    enough = F.least("left_a", "left_b") * (1 + threshold) >= threshold * (F.col("size_a") + F.col("size_b")) - 1e-6
    return left.join(right, "key").where("of_a != of_b").where(enough).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have a Jaccard similarity of ``threshold`` or
    more. component_id is the smallest doc_id that links reach, and kept marks that document.
    Documents without words are linked with nothing. Rows with one doc_id count as one document;
    rows without doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = stored(sketch_documents(docs), "sketches")
    nodes = stored(
        sketches.where("n_shingles > 0").groupBy("mark").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        ), "nodes",
    )
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda band: F.xxhash64(band, F.slice("registers", band * BAND + 1, F.lit(BAND))),
    )
    bands = nodes.select("node", F.explode(band_keys).alias("band"))

    def in_company(bands: DataFrame) -> DataFrame:
        """Rows of bands that several nodes share, with their number."""
        shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        return bands.join(shared, "band").select("band", "node", "n")

    met = stored(in_company(bands), "bands")
    hashes = WordHashes()
    members = met.select("node").distinct().join(nodes, "node")
    sets = stored(
        per_text(
            members.join(docs, F.col("node") == F.col("doc_id")),
            ["node", "mark", "n_shingles", "registers"],
            lambda text: (shingles(text, hashes).view(np.int64),), "shingles array<long>",
        ).where(F.size("shingles") == F.col("n_shingles")).drop("mark"), "sets",
    )
    sets = stored(linkable(sets, threshold), "linkable")
    groups = stored(in_company(met.drop("n").join(sets.select("node"), "node")), "met")
    # The member that meets most others, in all bands together, is the likeliest origin of copies.
    weight = groups.groupBy("node").agg(F.sum("n").alias("weight"))
    groups = groups.join(weight, "node")
    hubs = groups.groupBy("band").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("hub"))
    groups = stored(groups.join(hubs, "band").select("band", "node", "weight", "hub"), "groups")

    with_hub = groups.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    component = connected_components(stored(verified(with_hub.distinct(), sets, threshold), "verified"))
    for compare in (_with_another_hub, _with_each_other):
        placed = groups.join(component, "node", "left").select(
            "band", "node", "weight", "hub", F.coalesce("component", "node").alias("component")
        )
        more = stored(verified(compare(placed, sets, threshold).distinct(), sets, threshold), "verified")
        if not more.isEmpty():
            component = connected_components(component.union(more))
    by_mark = nodes.join(component, "node", "left").select(
        "mark", F.coalesce("component", "node").alias("component")
    )
    found = sketches.join(by_mark, "mark", "left")
    component_id = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), (component_id == F.col("doc_id")).alias("kept")
    )
