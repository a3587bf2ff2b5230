"""Search and classifiers on small rows made up for the tests."""

import numpy as np

from footfall.llm import ball_tree, quality, toxicity


def test_top_inner_products_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 6)).round(2)
    vectors[700:720] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [None] * 6), (2200, [float("nan")] * 6), (2300, [])]
    table = ball_tree.whole_number_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = {}
    for r in ball_tree.top_inner_products(table, table.where("id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors * 1024).astype(np.int64)
    for q in range(0, 1500, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        assert got.pop(q) == [(i, scores[i]) for i in order]
    assert not got


def labelled(spark, good, bad, label):
    texts = [(i, good(i) if i % 4 else bad(i)) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(bool(i % 4)) if label == "quality" else int(not i % 4)) for i in range(300)] + [(5, None)],
                                   f"doc_id bigint, {label} int")
    return docs, labels, [t for _, t in texts]


def sentence(i):
    words = np.random.default_rng(i).choice(["sun", "tree", "walks", "slowly", "over", "green", "hills", "and"], 40)
    return " ".join(words) + "."


def test_toxicity_of_unseen_texts(spark):
    docs, labels, texts = labelled(spark, sentence, lambda i: sentence(i).replace("tree", "vilegrub"), "toxic")
    scores = toxicity.fit_toxicity(docs, labels).scores(texts)
    assert scores[300:400:4].min() > 0.3 > max(scores[301:400:4].max(), scores[400], scores[401])
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")).scores(texts[:2]).tolist() == [0, 0]


def test_toxicity_in_another_script(spark):
    # Made-up Russian-looking sentences; the two words that differ have the same length.
    words = str.maketrans("adehilnorstuvwyg", "адехилнорстувшыг")

    def russian(i):
        return sentence(i).translate(words).replace("трее", "дверь")

    docs, labels, texts = labelled(spark, russian, lambda i: russian(i).replace("дверь", "жмурк"), "toxic")
    scores = toxicity.fit_toxicity(docs, labels).scores(texts)
    assert scores[300:400:4].min() > 0.3 > scores[301:400:4].max()


def test_quality_of_unseen_texts(spark):
    docs, labels, texts = labelled(spark, sentence, lambda i: sentence(i).upper().replace(" ", "!! "), "quality")
    scores = quality.fit_quality(docs, labels).scores(texts)
    assert scores[301:400:4].min() > 0.3 > scores[300:400:4].max()
    assert quality.fit_quality(docs, labels.where("quality = 1")).scores(texts[:2]).tolist() == [1, 1]
