"""Text quality from document statistics, by gradient-boosted trees.

Trees are grown on histograms of binned statistics and kept as complete binary trees in flat arrays, so a batch of
documents walks down all of them with a few numpy steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.llm.samples import fold, sample
from synclane.llm.tables import read_table

#: The trees are fitted on this many labelled documents at most.
TRAINING_SAMPLE = 20_000
#: Documents that score less are of low quality.
GOOD = 0.7
DEPTH, TREES, BINS, RATE = 4, 80, 64, 0.15
STATISTICS = ("log_bytes", "log_words", "word_bytes", "letters", "upper", "digits", "marks", "stops", "beyond_ascii",
              "different_words", "commonest_word", "same_again", "words_with_marks", "lone_marks", "lines", "same_lines",
              "commonest_mark")
_CLASS = np.full(256, 5)
for _group, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\n\r\v\f", range(128, 256))):
    _CLASS[list(_chars)] = _group
_STOPS = list(b".,;:'\"?-")


def statistics(text: bytes | None) -> list[float]:
    """STATISTICS of a UTF-8 text: sizes as logarithms, the rest as shares of bytes, words or lines."""
    text = text or b""
    words, lines = text.split(), text.splitlines()
    n, n_words, n_lines = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lower, upper, digits, _, beyond, marks = np.bincount(_CLASS, weights=by_byte, minlength=6)
    stops = by_byte[_STOPS].sum()
    others = np.where(_CLASS == 5, by_byte, 0)
    others[_STOPS] = 0
    counts = Counter(words)
    return [
        np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n_words, (lower + upper + beyond) / n,
        upper / max(1, lower + upper), digits / n, (marks - stops) / n, stops / n, beyond / n, len(counts) / n_words,
        max(counts.values(), default=0) / n_words, sum(a == b for a, b in zip(words, words[1:])) / n_words,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n_words, sum(c for w, c in counts.items() if len(w) == 1 and not w.isalnum()) / n_words,
        n_lines / n_words, 1 - len(set(lines)) / n_lines if lines else 0.0, others.max() / n]


@dataclass
class Trees:
    """Per tree, level by level: the statistic and the threshold of each inner node, and the value of each leaf."""
    base: float
    statistic: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for statistic, threshold, value in zip(self.statistic, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, statistic[node]] > threshold[node])
            total += value[node - len(statistic)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, good: np.ndarray, decay: float = 1.0) -> Trees:
    """Boost trees for the logistic loss; rows are documents, ``good`` their labels."""
    share = min(max(good.mean(), 1e-3), 1 - 1e-3) if len(good) else 0.5
    base, inner = np.log(share / (1 - share)), 2 ** DEPTH - 1
    n_trees = TREES if len(good) and 0 < good.mean() < 1 else 0
    trees = Trees(base, np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)))
    if not n_trees:
        return trees
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)])
    total = np.full(len(rows), base)
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - good, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for k, column in enumerate(binned):
                at = (node - first) * BINS + column
                g, h = (np.bincount(at, weights=w, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, bend))
                gain = g ** 2 / (h + decay) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + decay) - g[:, -1:] ** 2 / (h[:, -1:] + decay)
                gain = gain[:, :len(cuts[k])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for i in np.flatnonzero(top > best):
                    best[i], trees.statistic[tree, first + i], trees.threshold[tree, first + i] = top[i], k, cuts[k][at[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), trees.statistic[tree, node]] > trees.threshold[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, weights=w, minlength=inner + 1) for w in (slope, bend))
        trees.value[tree] = -RATE * g / (h + decay)
        total += trees.value[tree, leaf]
    return trees


def _statistics(text: str):
    @F.arrow_udf("array<double>")
    def of_each(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))
    return of_each(F.col(text).cast("binary"))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Fit on documents with a label of 0 or 1; NULL labels and labels without a document teach nothing."""
    rows = sample(docs, labels.where(F.col(label).isNotNull()).select(doc_id, label), TRAINING_SAMPLE, doc_id, text)
    rows = rows.select(_statistics(text).alias("statistics"), F.col(label).cast("double").alias("good")).toPandas()
    return fit(np.array(rows["statistics"].tolist()).reshape(len(rows), len(STATISTICS)), rows["good"].to_numpy())


def score(docs: DataFrame, trees: Trees, text: str = "text"):
    """A column with the quality of ``text``, from 0 to 1; NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def qualities(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            rows = np.array([statistics(t.as_py()) for t in part]).reshape(len(part), len(STATISTICS))
            yield pa.array(shared.value.score(rows))
    return qualities(F.col(text).cast("binary"))


def keep_good(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores GOOD or more."""
    return docs.where(score(docs, trees, text) >= GOOD)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned without the held-out quarter."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    trees = train(docs, labels.where(fold("doc_id", 4) != 2))
    scored = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score(docs, trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
