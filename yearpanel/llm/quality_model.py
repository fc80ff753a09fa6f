"""Score text quality with gradient-boosted trees over document statistics.

Trees are grown level by level on histograms of binned features, then flattened into arrays, so
that a whole batch of documents walks all trees with a few numpy look-ups. Fitting uses a bounded
sample of labelled documents on the driver; scoring runs where the documents are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.corpora import per_text

#: What ``statistics`` returns, in order.
FEATURES = (
    "log_words", "word_length", "distinct_words", "commonest_word", "upper", "digits", "symbols",
    "separators", "exclamations", "sentence_ends", "commas", "non_ascii", "white_space",
    "words_per_line", "repeated_lines", "symbol_words",
)
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&<>@~^_=+{}[]\\",
    "separators": b"|", "exclamations": b"!", "sentence_ends": b".?", "commas": b",",
    "non_ascii": bytes(range(128, 256)), "white_space": b" \t\n\r\x0b\x0c",
}
_MEMBERS = np.array([[b in members for b in range(256)] for members in _KINDS.values()], float)


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form; all zero for a null or empty one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, digits, *marks, foreign, space = (_MEMBERS @ letters).tolist()
    lines = [line for line in data.split(b"\n") if line.strip()]
    ends = sum(n for word, n in counts.items() if word[-1] in b"#*$%&|<>")
    return [
        float(np.log1p(len(words))), (len(data) - space) / len(words), len(counts) / len(words),
        max(counts.values()) / len(words), upper / len(data), digits / len(data),
        *[mark / len(words) for mark in marks], foreign / len(data), space / len(data),
        len(words) / len(lines), 1 - len(set(lines)) / len(lines), ends / len(words),
    ]


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees of one depth, each stored level by level: node i leads to 2i+1 and 2i+2."""

    base: float
    features: np.ndarray  # (trees, inner nodes)
    limits: np.ndarray  # (trees, inner nodes); larger values go right
    leaves: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        at = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(self.leaves.shape[1]))):
            node = 2 * node + 1 + (rows[at, self.features[trees, node]] > self.limits[trees, node])
        leaf = self.leaves[trees, node - self.features.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-(self.base + leaf)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4,
              rate: float = 0.15, bins: int = 64, ridge: float = 1.0) -> TreeModel:
    """Fit boosted trees to 0/1 labels by log-loss. With no rows or one label, a constant."""
    known = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(known / (1 - known)))
    inner, width = 2**depth - 1, rows.shape[1]
    if len(np.unique(labels)) < 2:
        n_trees = 0
    features = np.zeros((n_trees, inner), np.int64)
    limits = np.full((n_trees, inner), np.inf)
    leaves = np.zeros((n_trees, inner + 1))
    if not n_trees:
        return TreeModel(base, features, limits, leaves)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # (features, bins - 1)
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)], axis=1)
    margin = np.full(len(rows), base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (count, width, bins)
            sums = [
                np.bincount(cell.ravel(), np.repeat(v, width), count * width * bins).reshape(shape).cumsum(2)
                for v in (slope, bend)
            ]
            left, right = [s[:, :, :-1] for s in sums], [s[:, :, -1:] - s[:, :, :-1] for s in sums]
            whole = sums[0][:, :, -1:] ** 2 / (sums[1][:, :, -1:] + ridge)
            gain = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge) - whole
            gain[(left[1] < 1) | (right[1] < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            useful = gain.reshape(count, -1).max(axis=1) > 1e-9
            features[tree, first : first + count] = feature
            limits[tree, first : first + count] = np.where(useful, cuts[feature, cut], np.inf)
            place = node - first
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[place]] > limits[tree, node])
        leaf = node - inner
        total = [np.bincount(leaf, v, inner + 1) for v in (slope, bend)]
        leaves[tree] = rate * total[0] / (total[1] + ridge)
        margin += leaves[tree][leaf]
    return TreeModel(base, features, limits, leaves)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> TreeModel:
    """Fit on documents (doc_id, text) that have a label in ``labels`` (doc_id, label).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id; that bound is
    what lets them travel to every task and their statistics to the driver.
    """
    sample = (
        labels.where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
        .select("doc_id", F.col("label").cast("double").alias("label"))
    )
    rows = per_text(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
        ["doc_id", "label"], lambda text: (statistics(text),), "numbers array<double>",
    ).orderBy("doc_id", "label").select("label", "numbers").toArrow()
    numbers = np.array(rows["numbers"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit_trees(numbers, np.array(rows["label"].to_pylist(), float))


def score_quality(docs: DataFrame, columns: list[str], model: TreeModel) -> DataFrame:
    """The carried ``columns`` and score, the probability of label 1, for every document.

    Null and empty texts are scored too, by statistics that are all zero.
    """
    counted = per_text(docs, columns, lambda text: (statistics(text),), "score array<double>")
    names, place = counted.columns, len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(place).flatten().to_numpy(zero_copy_only=False)
            scores = pa.array(model.score(flat.reshape(-1, len(FEATURES))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], scores], names=names)

    schema = docs.select(*columns).schema.add("score", "double")
    return counted.mapInArrow(run, schema)
