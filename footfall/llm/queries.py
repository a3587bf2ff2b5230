"""Ready-made jobs over a data folder: each applies one operator to a whole table.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id,
turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (ball_tree, bpe, centroids, exact_dedup, mixing, neighbor_graph, page_text, passages, phrases, quality,
                          simhash, toxicity)
from footfall.llm.labels import fold
from footfall.llm.scoring import scorer
from footfall.session import materialize, store
from footfall.sources.tables import read_table

THRESHOLD = 0.3  # score from which a document counts as toxic, or as good


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into tokens and decode them again: token count and digests of ids and bytes."""
    encode, decode = bpe.codec(spark, bpe.load_vocabulary())
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    groups = exact_dedup.copy_groups(read_table(spark, data_dir, "documents"), digest_all=True)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 takes from each document."""
    measured = materialize(mixing.measure(read_table(spark, data_dir, "documents"), keep=["doc_id"]))
    mixed = mixing.mix(measured, mixing.source_targets(measured))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors of highest inner product for every hundredth vector."""
    vectors = ball_tree.whole_number_vectors(read_table(spark, data_dir, "embeddings"))
    return ball_tree.top_inner_products(vectors, vectors.where("id % 100 = 0"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by close pairs."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _predictions(docs, held_out, scorer(docs, model))


def _predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _predictions(docs, held_out, scorer(docs, model))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", page_text.main_text(spark, F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another document."""
    found = passages.passage_groups(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors found nearest by cosine for every fiftieth vector."""
    vectors = neighbor_graph.usable_vectors(read_table(spark, data_dir, "embeddings"))
    index = store(neighbor_graph.build_index(vectors))
    return neighbor_graph.nearest_neighbors(index, vectors.where("id % 50 = 0"), k=5)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), min_count=30, most=2000)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of 64 components in 16 clusters, after 3 rounds of moving the centroids."""
    vectors = centroids.grid_vectors(read_table(spark, data_dir, "embeddings"), dims=64, scale=64)
    return centroids.cluster(vectors, k=16, rounds=3).withColumnRenamed("id", "vec_id")
