"""A training corpus from raw documents, in five stages.

Each stage takes the documents the one before it kept and returns documents
with the same columns; the last adds their tokens. ``run`` writes every stage's
result as Parquet under the cluster's shared folder and reads it back, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, exact_dedup, mixing, quality, simhash
from footfall.llm.queries import THRESHOLD
from footfall.llm.scoring import scorer
from footfall.session import table_dir
from footfall.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return docs.where(scorer(docs, model) >= THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by close fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    measured = mixing.measure(docs)
    return mixing.repeated_documents(mixing.mix(measured, mixing.source_targets(measured)))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their packed token ids and token count."""
    encode, _ = bpe.codec(spark, bpe.load_vocabulary())
    return docs.withColumn("ids", encode(F.col("text"))).withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = table_dir(spark, sf_dir, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
