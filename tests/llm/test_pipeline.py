"""The corpus pipeline over rows whose ids are missing or repeated. All texts are made up."""

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import PLAIN_WORD, prose


def test_each_row_follows_its_own_verdict(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-pipeline-")
    bad = lambda i: prose(i, 60) + " grobword grobword grobword"
    rows = [(i, bad(i) if i % 3 == 0 else prose(i, 60), "en") for i in range(600)]
    rows += [(i, t, "en") for i in (None, 1001) for t in ("spam " * 60, bad(700), prose(701, 60), prose(701, 60))]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = lambda found: sorted(str(r.doc_id) + r.text[:4] for r in found.where("doc_id is null or doc_id > 1000").collect())

    clean, toxic = prose(701, 60)[:4], prose(700, 60)[:4]
    docs = corpus_pipeline.stored(corpus_pipeline.drop_low_quality(spark, docs, folder), "test")
    assert odd(docs) == sorted(i + t for i in ("None", "1001") for t in (clean, clean, toxic))
    docs = corpus_pipeline.stored(corpus_pipeline.drop_toxic(spark, docs, folder), "test")
    assert odd(docs) == sorted(i + clean for i in ("None", "1001") for _ in range(2))
    assert odd(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == ["1001" + clean]


def test_all_stages_with_clashing_columns_and_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="vitrine-pipeline-")
    rows = [(i, prose(i, 80)) for i in range(40)] + [(40, prose(3, 80)), (41, None), (42, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.length("text").cast("long").alias("n_chars"),
        *(F.lit(7).alias(c) for c in ("row_key", "kept", "score", "component_id", "id", "first", "n_words", "part", "length")))
    spark.createDataFrame([(i, int(i == 5)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("made-up", " ".join(rows[9][1].split()[20:40]))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for own, some in ((docs, True), (docs.limit(0), False)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            own = corpus_pipeline.stored(stage(spark, own, folder), "test")
            assert set(docs.columns) <= set(own.columns)
        left = {r.doc_id: r for r in own.collect()}
        assert (len(left) > 30) == some and not left.keys() & {40, 41, 42} and all(r.row_key == 7 for r in left.values())
        assert {r.doc_id for r in corpus_pipeline.pack(spark, own, folder).collect()} == left.keys()
        if some:
            assert len(PLAIN_WORD.findall(left[9].text)) == 60
