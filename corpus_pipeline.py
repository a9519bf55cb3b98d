"""From raw documents to token ids: the filters of a training corpus, one after the other.

    quality        documents that the quality model rejects go
    exact copies   one document of each text stays
    near copies    one document of each group of near-duplicates stays
    benchmarks     documents that hold passages of the benchmark go
    tokens         the remaining texts become token ids

Each stage is a function of (spark, docs, root) and returns the documents it keeps with all
their columns; the last one returns token ids and the text decoded from them in place of
the text.  Between stages the documents are written to the shared folder, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import bpe, decontaminate, exact_dedup, quality, simhash_dedup
from tillflow.llm.queries import table, vocabulary
from tillflow.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.drop_low_quality(docs, quality.train_quality_model(docs, table(spark, root, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, table(spark, root, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return bpe.encode_texts(docs, vocabulary("word_bpe_49k.json"), decoded_col="decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmarks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), name.replace(" ", "_"))
    return docs
