"""Toxic text, learned from confirmed toxic examples and unlabelled text.

The classifier is linear over the words a text holds.  It minimises the non-negative positive-unlabelled risk: with
the share ``prior`` of toxic text, the loss of taking unlabelled text for harmless, less the part of it that toxic
text causes, stands in for the loss on harmless text and is never let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclane.llm.samples import fold, sample
from synclane.llm.tables import read_table

#: The classifier is fitted on this many toxic and this many unlabelled documents at most.
TOXIC_SAMPLE = 3_000
UNLABELLED_SAMPLE = 9_000
#: A word counts if this many documents of the sample hold it.
LEAST_DOCUMENTS = 8
_TEXTS_AT_ONCE = 2_000


def words_held(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Pairs of text number and word number, each once and in order, and the words; NULL texts hold none."""
    cut = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}]+")
    words = cut.flatten().dictionary_encode()
    of = np.repeat(np.arange(len(texts)), np.diff(np.asarray(cut.offsets)))
    pairs = np.unique(of * max(1, len(words.dictionary)) + words.indices.to_numpy())
    return *np.divmod(pairs, max(1, len(words.dictionary))), words.dictionary.to_pylist()


@dataclass
class Model:
    weights: dict[str, float]
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The estimated probability that each text is toxic."""
        scores = []
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts.slice(i, _TEXTS_AT_ONCE)
            of, word, words = words_held(part)
            weight = np.array([self.weights.get(w, 0.0) for w in words])
            scores.append(self.bias + np.bincount(of, weights=weight[word], minlength=len(part)))
        return _sigmoid(np.concatenate(scores)) if scores else np.empty(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _minimise(of: np.ndarray, column: np.ndarray, n_columns: int, toxic: np.ndarray, prior: float, shrink: float,
              steps: int, rate: float) -> np.ndarray:
    """Weights of the columns and, last, the bias, after ``steps`` of Adam; ``shrink`` pulls weights to zero."""
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    state = np.append(np.zeros(n_columns), np.log(prior / (1 - prior)))
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        p = np.minimum(_sigmoid(state[-1] + np.bincount(of, weights=state[column], minlength=len(toxic))), 1 - 1e-12)
        harmless_risk = prior * np.log1p(-p[toxic]).mean() - np.log1p(-p[~toxic]).mean()
        # Slopes of the logistic loss: p - 1 for "toxic", p for "harmless".
        slope = np.where(toxic, -prior * p / n_toxic, p / n_other)
        if harmless_risk >= 0:
            slope += np.where(toxic, prior * (p - 1) / n_toxic, 0)
        else:
            slope = -slope  # back out of what was overfitted
        gradient = np.append(np.bincount(column, weights=slope[of], minlength=n_columns), slope.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        pace = rate / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        state -= pace * mean / (1 - 0.9 ** step)
        state[:-1] = np.sign(state[:-1]) * np.maximum(np.abs(state[:-1]) - pace[:-1] * shrink, 0)
    return state


def fit(texts: pa.Array, toxic: np.ndarray, prior: float, shrink: float = 0.02) -> Model:
    """Fit on texts of which ``toxic`` marks the confirmed ones; the others are unlabelled.

    A first fit that shrinks weights picks the words that matter, a second one weighs them.  Chance makes less of a
    difference between words the more toxic texts there are, so ``shrink`` is over the root of their number.
    """
    of, word, words = words_held(texts)
    kept = np.flatnonzero(np.bincount(word, minlength=len(words)) >= LEAST_DOCUMENTS)
    state = np.array([np.log(prior / (1 - prior))])
    if toxic.any() and not toxic.all():
        for pull, steps in ((shrink / np.sqrt(toxic.sum()), 150), (0.0, 400)):
            column = np.full(len(words), -1)
            column[kept] = np.arange(len(kept))
            held = column[word] >= 0
            state = _minimise(of[held], column[word[held]], len(kept), toxic, prior, pull, steps, rate=0.05)
            if pull:
                kept = kept[state[:-1] != 0]
    return Model({words[k]: float(w) for k, w in zip(kept, state[:-1])}, float(state[-1]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Fit on the rows of ``labels`` marked 1 and on any ``docs``; the marked share of ``labels`` is the prior.

    Labels that are NULL or have no document teach nothing.
    """
    known = labels.where(F.col(label).isNotNull())
    prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    toxic = sample(docs, known.where(F.col(label) == 1).select(doc_id), TOXIC_SAMPLE, doc_id, text)
    other = sample(docs, docs.select(doc_id), UNLABELLED_SAMPLE, doc_id, text)
    rows = toxic.select(text, F.lit(True).alias("toxic")).unionByName(other.select(text, F.lit(False).alias("toxic"))).toArrow()
    return fit(rows.column(text).combine_chunks(), rows.column("toxic").to_numpy(), min(max(prior, 1e-3), 1 - 1e-3))


def score(docs: DataFrame, model: Model, text: str = "text"):
    """A column with the toxicity of ``text``, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicities(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array(shared.value.score(part))
    return toxicities(F.col(text).cast("string"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the held-out fifth."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    teaching = fold("doc_id", 5) != 0
    model = train(docs.where(teaching), labels.where(teaching))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
