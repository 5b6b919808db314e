"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with the columns of ``documents``; the last one
returns the training sequences.  Between stages the documents are written as Parquet and read again, so when a stage starts,
the scratch tables of the one before are of no more use and are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from synclane.llm import decontamination, near_duplicates, packing, personal_data, quality
from synclane.llm.encoding import tokenizer_file
from synclane.llm.tables import noted, read_table, remove, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The scratch tables of the last stage, for each thread its own.
_scratch: ContextVar[list[str]] = ContextVar("scratch")


def _stage(function: Stage) -> Stage:
    """A stage that first removes the scratch tables of the last one and notes its own."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove(spark, _scratch.get([]))
        _scratch.set(made := [])
        with noted(made):
            return function(spark, docs, sf_dir)
    return run_stage


@_stage
def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labelled ones."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


@_stage
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@_stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_stage
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and what gives it away replaced in their texts."""
    return personal_data.sanitise(docs)


@_stage
def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2048 token ids, with the documents in each."""
    return packing.sequences(packing.pack(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder.  Of the tables written on the way, only the result stays."""
    docs, before = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        kept = stage(spark, docs, sf_dir)
        with noted(now := []):
            docs = written(kept, name.replace(" ", "-"))
        remove(spark, before)
        before = now
    remove(spark, _scratch.get([]))
    return docs
