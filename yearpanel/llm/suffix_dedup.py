"""Remove byte strings that occur more than once in a corpus, found with suffix arrays.

Suffix arrays of everything would be sorted for little: most text occurs once. So every text is
first reduced to anchors, positions chosen by content: of all 32-byte strings inside a 200-byte
string, the one with the smallest hash. Equal 200-byte strings have equal anchors at the same
place, so only the surroundings (contexts) of anchors that occur twice can hold repeats.

* A context that occurs twice as a whole is repeated text, and needs no sorting.
* The other contexts of a repeated anchor, with one copy of each whole one, go to shards. Each
  shard sorts its suffixes by doubling (only groups that are still tied are sorted again) and takes
  common prefixes of neighbours; those of 200 bytes or more mark repeats.
* An anchor with very many different contexts is dealt over several shards. These send each
  different string of it once, as a digest, and equal ones meet in a grouped count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.corpora import per_text, stored

GRAM = 32
#: Contexts of one anchor that a shard takes.
SHARD_CONTEXTS = 4000
#: Bytes of contexts that are sorted together.
SHARD_BYTES = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, built by doubling."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * (_MIX + np.uint64(2 * width)) + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    return hashes * _MIX


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes."""
    span, found, step = length - GRAM + 1, [], 1 << 22
    grams = gram_hashes(data) if len(data) >= length else np.empty(0, np.uint64)
    for start in range(0, len(grams) - span + 1, step):
        part = grams[start : start + step + span - 1]
        # The position in the low bits finds the first of equal minima.
        keys = (part & ~np.uint64(0xFFFFFF)) | np.arange(len(part), dtype=np.uint64)
        rows = np.full(-(-len(part) // span) * span, np.iinfo(np.uint64).max)
        rows[: len(part)] = keys
        rows = rows.reshape(-1, span)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(part) - span + 1
        least = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])
        found.append(np.unique(least & np.uint64(0xFFFFFF)).astype(np.int64) + start)
    places = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
    return places, grams[places].view(np.int64)


def context(place: int, size: int, length: int) -> tuple[int, int]:
    """Start and end of the bytes that strings with an anchor at ``place`` can cover."""
    return max(0, place - length + GRAM), min(size, place + length)


def suffix_array(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Positions with ``room`` for ``length`` bytes, in the order of at least those bytes.

    Larsson-Sadakane: ranks by the first h bytes give ranks by 2h, and only suffixes whose rank is
    shared are sorted again. Suffixes without room leave once no longer one builds on their rank.
    """
    size, width = len(data), 8
    depth = width
    while depth < length:
        depth *= 2
    padded = np.concatenate([data, np.zeros(width, np.uint8)]).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for i in range(width):
        keys = (keys << np.uint64(8)) | padded[i : size + i]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    places = np.arange(size)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    while width < depth:
        width *= 2
        places = places[room[order[places]] >= length - depth + width]
        head = first[places]
        tied = places[~head | np.concatenate([~head[1:], [False]])] if len(places) else places
        if not len(tied):
            break
        members = order[tied]
        keys = rank[members] * (size + 1) + rank[np.minimum(members + width // 2, size)] + 1
        again = np.argsort(keys, kind="stable")
        order[tied], keys = members[again], keys[again]
        first[tied] = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(first[tied], tied, 0))
    return order[room[order] >= length]


def common_prefixes(data: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """For each place in ``order``, whether it shares ``least`` bytes with the one before.

    Kasai's rule: when a suffix and the one before it in order both move on by a byte, their common
    prefix is one shorter. So bytes are compared only where that chain breaks, or after ``least``
    steps, for twice ``least`` bytes; the rest follows by subtraction.
    """
    size = len(data)
    before = np.full(size, -9)
    before[order[1:]] = order[:-1]
    breaks = np.ones(size, bool)
    breaks[1:] = before[1:] != before[:-1] + 1
    breaks[::least] = True
    starts = np.flatnonzero(breaks & (before >= 0))
    padded = np.concatenate([data.astype(np.int16), np.full(2 * least, -1, np.int16)])
    shared, active = np.zeros(size, np.int64), starts
    for step in range(2 * least):
        mine, other = active + step, before[active] + step
        same = (padded[mine] == padded[other]) & (padded[mine] >= 0)
        active = active[same]
        if not len(active):
            break
        shared[active] += 1
    last = np.maximum.accumulate(np.where(breaks, np.arange(size), 0))
    return (shared[last] - (np.arange(size) - last) >= least)[order]


def repeats_in_shard(contexts: list[bytes], owners: np.ndarray, length: int):
    """Equal strings in a shard: for every start of a string, its context, offset and class.

    Returns context numbers, offsets, class numbers and whether the class has two different starts
    in the corpus; ``owners`` numbers the corpus position where each context begins.
    """
    sizes = np.array([len(c) for c in contexts])
    data = np.frombuffer(b"".join(contexts), np.uint8)
    ends, which = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
    order = suffix_array(data, ends[which] - np.arange(len(data)), length)
    classes = np.cumsum(~common_prefixes(data, order, length))
    which = which[order]
    offset = order - (ends - sizes)[which]
    place = owners[which] + offset
    edges = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]]))
    low, high = np.minimum.reduceat(place, edges), np.maximum.reduceat(place, edges)
    number = np.cumsum(np.concatenate([[0], classes[1:] != classes[:-1]]))
    return which, offset, number, (low != high)[number]


def _sort_shards(length: int):
    """Task function over contexts sorted by shard: rows of repeated and of still open strings."""

    def rows_of(shard: list[dict]) -> pa.RecordBatch:
        owners = np.array([r["doc_id"] for r in shard], np.int64) * np.int64(0x5851F42D4C957F2D)
        owners += np.array([r["begin"] for r in shard], np.int64)
        texts = [r["context"] for r in shard]
        which, offset, number, repeated = repeats_in_shard(texts, owners, length)
        order = np.lexsort((offset[repeated], which[repeated]))
        w, o = which[repeated][order], offset[repeated][order]
        new = np.concatenate([[True], (w[1:] != w[:-1]) | (o[1:] != o[:-1] + 1)]) if len(w) else np.empty(0, bool)
        ends = np.concatenate([new[1:], [True]]) if len(w) else new
        out = [(shard[a]["gram"], shard[a]["mark"], int(b), int(c) + length, None, None)
               for a, b, c in zip(w[new], o[new], o[ends], strict=True)]
        # Strings of anchors that other shards hold too: each different one once, as a digest.
        split = np.flatnonzero(np.array([r["parts"] > 1 for r in shard], bool)[which])
        _, one = np.unique(number[split], return_index=True)
        for i in split[one]:
            r, b = shard[which[i]], int(offset[i])
            digest = xxhash.xxh3_64_intdigest(r["context"][b : b + length]) - 2**63
            out.append((r["gram"], r["mark"], b, b + length, digest, int(owners[which[i]] + b)))
        columns = list(zip(*out, strict=True)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["gram", "mark", "start", "stop", "digest", "place"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                key = row["gram"], row["part"]
                if size > SHARD_BYTES and key != last:
                    yield rows_of(shard)
                    shard, size = [], 0
                shard.append(row)
                size, last = size + len(row["context"]), key
        if shard:
            yield rows_of(shard)

    return run


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Bytes covered by repeated strings: rows (doc_id, start, stop), which may overlap."""
    np.seterr(over="ignore")

    def find(text: str | None) -> tuple:
        data = (text or "").encode()
        places, grams = anchors(np.frombuffer(data, np.uint8), length)
        bounds = [context(p, len(data), length) for p in places.tolist()]
        marks = [xxhash.xxh3_64_intdigest(data[a:b], seed=b - a) - 2**63 for a, b in bounds]
        return ([
            {"gram": g, "mark": m, "begin": a, "end": b}
            for g, m, (a, b) in zip(grams.tolist(), marks, bounds, strict=True)
        ],)

    found = per_text(
        docs.select("doc_id", "text"), ["doc_id"], find,
        "anchors array<struct<gram:long,mark:long,begin:int,end:int>>",
    ).select("doc_id", F.inline("anchors"))
    found = stored(found, "anchors")
    twice = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    found = stored(found.join(twice, "gram"), "repeated_anchors")
    contexts = found.groupBy("gram", "mark").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "begin", "end")).alias("one")
    )
    kinds = contexts.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    contexts = stored(contexts.join(kinds, "gram", "left"), "contexts")

    parts = F.ceil(F.col("kinds") / SHARD_CONTEXTS).cast("int")
    mixed = contexts.where("kinds is not null").select(
        F.col("one.doc_id").alias("doc_id"),
        F.struct("gram", "mark", "one.begin", "one.end", parts.alias("parts"),
                 F.pmod("mark", parts).cast("int").alias("part")).alias("c"),
    )

    def cut(text: str | None, wanted: list[dict]) -> tuple:
        data = (text or "").encode()
        return ([w | {"context": data[w["begin"] : w["end"]]} for w in wanted],)

    fields = "gram:long,mark:long,begin:int,end:int,parts:int,part:int"
    texts = per_text(
        mixed.groupBy("doc_id").agg(F.collect_list("c").alias("wanted")).join(docs.select("doc_id", "text"), "doc_id"),
        ["doc_id"], cut, f"contexts array<struct<{fields},context:binary>>", ("text", "wanted"),
    ).select("doc_id", F.inline("contexts"))
    shards = texts.repartition("gram", "part").sortWithinPartitions("gram", "part")
    sorted_out = stored(shards.mapInArrow(
        _sort_shards(length), "gram long, mark long, start int, stop int, digest long, place long"
    ), "sorted")
    across = sorted_out.where("digest is not null")
    meeting = across.groupBy("digest").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b")
    within = sorted_out.where("digest is null").select("gram", "mark", "start", "stop")
    partly = within.union(across.join(meeting, "digest").select("gram", "mark", "start", "stop"))
    whole = contexts.where("n > 1").select(
        "gram", "mark", F.lit(0).alias("start"), (F.col("one.end") - F.col("one.begin")).alias("stop")
    )
    return found.join(whole.union(partly), ["gram", "mark"]).select(
        "doc_id", (F.col("begin") + F.col("start")).alias("start"), (F.col("begin") + F.col("stop")).alias("stop")
    )


def without_spans(text: str | None, spans: list[dict] | None) -> tuple[bytes, bytes, int]:
    """A text's bytes, those outside all spans, and the number of separate runs removed."""
    data, kept, at, runs = (text or "").encode(), [], 0, 0
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if span["start"] > at or not runs:
            kept.append(data[at : span["start"]])
            runs += 1
        at = max(at, span["stop"])
    return data, b"".join(kept) + data[at:], runs


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Every byte inside a string of ``length`` bytes that also starts elsewhere goes, the first
    occurrence included. A null text counts as empty. Rows with one doc_id are separate documents
    where the texts are the same, so repeated rows lose all strings.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )

    def digest(text: str | None, found: list[dict] | None) -> tuple:
        data, kept, runs = without_spans(text, found)
        return len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()

    return per_text(
        docs.select("doc_id", "text").join(spans, "doc_id", "left"), ["doc_id"], digest,
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string", ("text", "spans"),
    )
