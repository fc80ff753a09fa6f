"""Mix sources to target weights, with a limit on how often a document may repeat.

Weights share out the wished size. A source that would repeat more than ``max_epochs`` times is
held at that limit and the others share what is left by weight. The level at which this settles
has a closed form: order sources by (limit / weight); the held ones are the first of them.

Sampling takes whole passes over a source and then part of one: documents in a seeded order until
the target is met. Running sums find that point in two steps, over buckets of a source and then
inside a bucket, so that no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearpanel.llm.corpora import word_count

#: Parts into which the seeded order of each source is cut.
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Targets from one row (source, source_size) per source.

    ``weights`` go to the sources by code point, null last, and repeat. Returns source,
    source_size and target; a source of size 0 gets 0.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place)
    ).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wished = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (wished - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level).withColumn(
        "fits", F.col("level") * F.col("weight") <= F.col("most")
    )
    settled = F.min(F.when(F.col("fits"), F.struct(F.col("most") / F.col("weight"), "level"))).over(
        everything
    )["level"]
    # With no source below its limit, every source is held at it.
    target = F.least(F.col("most"), F.coalesce(settled * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source. Returns doc_id, source, size (words), source_size,
    target (of the source) and copies (times the document is taken, at most ``max_epochs``
    rounded up). Null texts have size 0; null sources are one source. The same rows give the same
    mix on every run; equal rows are told apart only by place, which changes no total.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    ).withColumn("turn", F.xxhash64(F.lit(seed), "doc_id"))
    sized = sized.withColumn("bucket", F.pmod(F.shiftrightunsigned("turn", 40), F.lit(BUCKETS)))
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("key")
    sized = sized.select("*", key)
    buckets = sized.groupBy("key", "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
        weights, share, max_epochs,
    ).select(key, "source_size", "target")
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select(
        "key", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("start")
    ).join(targets, "key")
    inside = Window.partitionBy("key", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    passes = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(0)
    part = F.col("target") - F.col("passes") * F.col("source_size")
    # The document at the border is taken if that brings the total nearer to the target.
    extra = (F.col("before") + F.col("size") / 2 <= part) & (part > 0)
    return (
        sized.join(starts, ["key", "bucket"])
        .select("doc_id", "source", "size", "source_size", "target",
                before.alias("before"), passes.alias("passes"))
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("passes") + extra.cast("long")).cast("int").alias("copies"))
    )
