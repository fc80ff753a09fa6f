"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors get one more component that gives them all the same length, which turns the largest inner
product into the smallest distance. Each of several tables cuts random projections into cells; the
cells of all its projections together name a bucket. A query visits its own bucket and then those
it most likely just missed, in the order of how near it lies to the cell borders. Every bucket
ranks its members by exact inner product, and the tables' best are merged. How many tables and
buckets that takes is fitted on true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HashTables:
    """Projections (tables, hashes, dimensions + 1), their shifts, and the width of a cell."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    length: float  # the common length that vectors are filled up to

    def places(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Positions in units of cells: (vectors, tables, hashes). Queries are not filled up."""
        missing = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        filled = np.hstack([vectors, np.zeros_like(missing)[:, None] if queries else missing[:, None]])
        if queries:  # their length doesn't change the order; a common one suits the cells
            filled *= self.length / np.linalg.norm(filled, axis=1, keepdims=True)
        return np.einsum("vd,thd->vth", filled, self.projections) / self.width + self.shifts

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Key of each vector's own bucket in every table: (vectors, tables)."""
        cells = np.floor(self.places(vectors, False)).astype(np.int64)
        return np.stack([bucket_keys(cells[:, t], t) for t in range(cells.shape[1])], axis=1)


def likely_buckets(place: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` buckets (rows of cells) most likely to hold near vectors, best first.

    A step over a border costs its squared distance. Sets of steps come from a heap, each made
    from a cheaper one by moving its last step on or by adding the next.
    """
    cell = np.floor(place).astype(np.int64)
    inside = place - cell
    if not len(place):
        return cell[None]
    steps = sorted(
        [(x * x, i, -1) for i, x in enumerate(inside)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(inside)]
    )
    found, heap = [cell], [(steps[0][0], (0,))]
    while heap and len(found) < count:
        cost, chosen = heapq.heappop(heap)
        if len({steps[i][1] for i in chosen}) == len(chosen):
            moved = cell.copy()
            for i in chosen:
                moved[steps[i][1]] += steps[i][2]
            found.append(moved)
        last = chosen[-1]
        if last + 1 < len(steps):
            step = steps[last + 1][0]
            heapq.heappush(heap, (cost + step, (*chosen, last + 1)))
            heapq.heappush(heap, (cost + step - steps[last][0], (*chosen[:-1], last + 1)))
    return np.array(found)


def make_tables(dimensions: int, length: float, tables: int, hashes: int, width: float, seed: int = 5) -> HashTables:
    draw = np.random.default_rng(seed)
    return HashTables(
        draw.standard_normal((tables, hashes, dimensions + 1)), draw.random((tables, hashes)), width * length, length
    )


def bucket_keys(cells: np.ndarray, table: int) -> np.ndarray:
    """One 64-bit key per row of cells in a table."""
    keys = np.full(len(cells), 1_469_598_103 + table, np.int64)
    with np.errstate(over="ignore"):
        for i in range(cells.shape[-1]):
            keys = (keys ^ cells[..., i]) * np.int64(1_099_511_628_211)
            keys ^= keys >> 31
    return keys


def nearest(query: np.ndarray, rough: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
    """Positions and scores of the ``count`` largest products, ties to smaller ids.

    ``rough`` preselects; final scores are summed the same way for each vector, so that equal
    vectors tie.
    """
    near = np.arange(len(rough))
    if len(rough) > count:
        near = np.flatnonzero(rough >= np.partition(rough, -count)[-count] - 1e-9 * np.abs(rough).max())
    scores = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -scores))[:count]
    return near[order], scores[order]


def true_neighbours(vectors: DataFrame, sample: np.ndarray, ids: np.ndarray, count: int) -> DataFrame:
    """The ``count`` nearest of all vectors to each of a few: query, vec_id, embedding.

    One pass over the vectors where they lie; every task hands on only its own best.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, sample.shape[1])
            scores = sample @ rows.T
            scores[ids[:, None] == batch.column(0).to_numpy()[None]] = -np.inf
            top = np.argsort(-scores, axis=1)[:, :count]
            query = np.repeat(np.arange(len(sample)), top.shape[1])
            part = pa.table({
                "query": query, "score": np.take_along_axis(scores, top, axis=1).ravel(),
                "vec_id": batch.column(0).take(pa.array(top.ravel())), "embedding": batch.column(1).take(pa.array(top.ravel())),
            })
            held = part if held is None else pa.concat_tables([held, part])
            held = held.sort_by([("query", "ascending"), ("score", "descending")])
            query = held["query"].to_numpy()
            held = held.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < count))
        if held is not None:
            yield from held.to_batches()

    found = vectors.mapInArrow(best, "query long, score double, vec_id long, embedding array<double>")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.where(F.col("score") > float("-inf")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= count
    ).select("query", "vec_id", "embedding")


#: Tables, and the width of a cell as a share of the vectors' length, that an index may use.
SETTINGS = ((8, 1.5), (4, 1.5), (4, 2.5), (1, 2.5))
MOST_PROBES = 1024


def fitted_index(sample: np.ndarray, n_queries: int, near: np.ndarray, owner: np.ndarray, hashes: int, length: float,
                 recall: float) -> tuple[HashTables, int]:
    """The index and probes that find ``recall`` of true neighbours with the fewest comparisons.

    The first ``n_queries`` vectors of ``sample`` ask; ``near`` are their neighbours among all
    vectors, each with its query's number in ``owner``. ``sample`` tells how full the visited buckets are.
    """
    best = (len(sample) * n_queries, None, 0)  # a search of all vectors
    for tables, width in SETTINGS:
        index = make_tables(sample.shape[1], length, tables, hashes, width)
        home, at, places = index.buckets(near), index.buckets(sample), index.places(sample[:n_queries], True)
        probes = 1
        while probes <= min(MOST_PROBES, 3**hashes):
            probes *= 2
            found = compared = 0
            for query, place in enumerate(places):
                keys = [bucket_keys(likely_buckets(p, probes), t) for t, p in enumerate(place)]
                own = home[owner == query]
                found += np.any([np.isin(own[:, t], k) for t, k in enumerate(keys)], axis=0).sum()
                compared += sum(np.isin(at[:, t], k).sum() for t, k in enumerate(keys))
            if compared >= best[0]:
                break
            if found >= recall * len(near):
                best = (compared, index, probes)
                break
    if best[1] is None:  # no setting visits less: one bucket holds all
        return make_tables(sample.shape[1], length, 1, 0, 1.0), 1
    return best[1], best[2]


def _rank_region(dimensions: int, count: int):
    """Function for the queries and vectors of one region: each query's ``count`` + 1 best of its buckets."""
    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        result: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if asked.num_rows and held.num_rows:
            unpack = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
            held = held.sort_by("bucket")
            questions, rows, ids = unpack(asked), unpack(held), held["vec_id"].to_numpy()
            keys = asked["keys"].combine_chunks()
            visited, visitor = keys.flatten().to_numpy(), np.repeat(np.arange(len(questions)), keys.value_lengths().to_numpy())
            order = np.argsort(visited, kind="stable")
            visited, visitor = visited[order], visitor[order]
            buckets, starts = np.unique(held["bucket"].to_numpy(), return_index=True)
            found: dict[int, list] = {}
            for bucket, start, end in zip(buckets, starts, [*starts[1:], len(rows)], strict=True):
                here = np.unique(visitor[slice(*np.searchsorted(visited, [bucket, bucket + 1]))])
                for first in range(start, end, 8192):
                    part = slice(first, min(first + 8192, end))
                    for some in range(0, len(here), 256):
                        rough = questions[here[some : some + 256]] @ rows[part].T
                        for query, scores in zip(here[some : some + 256], rough, strict=True):
                            near, exact = nearest(questions[query], scores, rows[part], ids[part], count + 1)
                            found.setdefault(query, []).append((ids[part][near], exact))
            own = asked["vec_id"].to_numpy()
            for query, lists in found.items():
                near, scores = (np.concatenate(column) for column in zip(*lists, strict=True))
                near, first = np.unique(near, return_index=True)  # tables may have found a vector repeatedly
                scores = scores[first]
                order = np.lexsort((near, -scores))
                order = order[near[order] != own[query]][:count]
                result.append((np.full(len(order), own[query]), near[order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*result, strict=True)] or [np.empty(0)] * 3
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], pa.float64()),
        })

    return rank


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, bucket_size: int = 200,
                       region_size: int = 65_536, recall: float = 0.95, sample_size: int = 4096,
                       sample_queries: int = 64) -> DataFrame:
    """For each query its ``count`` nearest vectors: query_id, rank (from 1), vec_id and score.

    Both inputs have vec_id and embedding; a vector is never its own neighbour. The number of
    hashes follows the table's size, so that an average bucket would hold about ``bucket_size``. Tables,
    cells and probes are fitted to find ``recall`` of the true neighbours of ``sample_queries`` vectors,
    sought among all vectors, with the fewest comparisons. How few depends on the vectors: where they
    form groups a small part of the table is visited, where they lie alike in all directions most of it.

    Vectors that are null or zero, or hold a null or non-finite number, or lack the usual number of
    dimensions, take no part. Repeated vec_ids count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            sound & F.exists("embedding", lambda x: x != 0)
        )

    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    kind = usable(vectors).groupBy(F.size("embedding").alias("dimensions")).agg(
        F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("length")
    ).orderBy(F.desc("n"), "dimensions").first()
    result = "query_id long, rank int, vec_id long, score double"
    if kind is None:
        return vectors.sparkSession.createDataFrame([], result)
    fits = F.size("embedding") == kind.dimensions
    vectors, queries = usable(vectors).where(fits), usable(queries).where(fits)

    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    sample, ids = np.array(drawn["embedding"].to_pylist()), drawn["vec_id"].to_numpy()
    asking = min(sample_queries, len(sample))
    truth = true_neighbours(vectors, sample[:asking], ids[:asking], count).toArrow()
    hashes = max(1, round(np.log2(kind.n / bucket_size)))
    near = np.array(truth["embedding"].to_pylist()).reshape(-1, kind.dimensions)
    index, probes = fitted_index(sample, asking, near, truth["query"].to_numpy(), hashes, kind.length, recall)

    def keyed(df: DataFrame, as_queries: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column(1).flatten().to_numpy().reshape(-1, kind.dimensions)
                if as_queries:
                    places = index.places(rows, True)
                    keys = [np.concatenate([bucket_keys(likely_buckets(p, probes), t) for t, p in enumerate(row)]) for row in places]
                else:
                    keys = list(index.buckets(rows))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=["vec_id", "embedding", "keys"]
                )

        return df.mapInArrow(run, "vec_id long, embedding array<double>, keys array<long>")

    # Buckets are dealt into regions, so that a query meets all it visits of a region at once.
    regions = F.lit(max(1, -(-kind.n * index.shifts.shape[0] // region_size)))
    region = lambda key: F.pmod(key, regions)
    members = keyed(vectors, False).select("vec_id", "embedding", F.explode("keys").alias("bucket")).withColumn("region", region(F.col("bucket")))
    visits = keyed(queries, True).distinct().withColumn(
        "region", F.explode(F.array_distinct(F.transform("keys", region)))
    ).withColumn("keys", F.filter("keys", lambda key: region(key) == F.col("region")))
    # Crowded regions are cut into parts, and so are their visitors; each part meets each part.
    size = lambda df, name: df.groupBy("region").agg(F.ceil(F.count("*") / (2 * region_size)).cast("int").alias(name))
    parts = size(members, "parts").join(size(visits, "query_parts"), "region")
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = members.join(parts, "region").withColumn("part", dealt("parts")).withColumn("query_part", every("query_parts"))
    visits = visits.join(parts, "region").withColumn("query_part", dealt("query_parts")).withColumn("part", every("parts"))
    place = ["region", "part", "query_part"]
    found = visits.select(*place, "vec_id", "embedding", "keys").groupBy(*place).cogroup(
        members.select(*place, "vec_id", "embedding", "bucket").groupBy(*place)
    ).applyInArrow(_rank_region(kind.dimensions, count), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
