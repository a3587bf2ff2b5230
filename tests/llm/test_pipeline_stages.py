"""All stages of the corpus pipeline on documents with nulls, repeated rows and clashing column names."""

from pyspark.sql import functions as F

import corpus_pipeline
from footfall.sources.tables import read_table


def test_stages_on_odd_documents(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    docs = read_table(spark, folder, "documents").limit(300)
    names = {"row": 1, "print": "x", "marked": True, "slot": 2, "size": 3, "digest": "y", "stay": 4}  # also used inside the stages
    # Made-up rows: no text, an empty one, and the same row twice.
    added = docs.limit(1).withColumn("text", F.explode(F.array(F.lit(None), F.lit(""), F.lit("one more text " * 40), F.lit("one more text " * 40))))
    docs = docs.unionByName(added.withColumn("doc_id", F.lit(10**9).cast("long"))).withColumns({n: F.lit(v) for n, v in names.items()})
    columns, texts = docs.columns, {r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns[: len(columns)] == columns
        assert {r.text for r in docs.collect()} <= texts
        if name in ("exact_dedup", "near_dedup"):
            assert docs.count() == docs.select("text").distinct().count() > 0
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert docs.columns[len(columns) :] == ["ids", "n_tokens"]
    assert docs.where("octet_length(ids) <> 4 * n_tokens or n_tokens is null").count() == 0
