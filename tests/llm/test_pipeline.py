"""The pipeline on documents with null and repeated ids.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tripspark.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size long"


def stored(spark, path, rows, labels=()):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return spark.read.parquet(f"{path}/documents.parquet")


def test_rows_with_null_and_repeated_ids_are_kept_one_by_one(spark, tmp_path):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choice("aeioustrn") for _ in range(6)) for _ in range(80)) for _ in range(30)]
    texts = prose + [prose[0].upper(), prose[1] + " end", None, ""]
    ids = [None if i % 5 == 0 else i // 3 for i in range(len(texts))]
    docs = stored(spark, tmp_path, [(i, t, "en", "s", 500, 1, 2) for i, t in zip(ids, texts, strict=True)])
    path = str(tmp_path)
    assert corpus_pipeline.drop_low_quality(spark, docs, path).count() == len(texts)
    single = corpus_pipeline.drop_exact_copies(spark, docs, path)
    assert sorted((r.text or "").lower() for r in single.collect()) == sorted({(t or "").lower() for t in texts})
    apart = corpus_pipeline.drop_near_copies(spark, docs, path)
    assert apart.count() == len(texts) - 2 and apart.columns == docs.columns
    mixed = corpus_pipeline.mix_sources(spark, docs, path)
    taken = mixing.mix(docs).agg(F.sum("target") / F.count("*")).first()[0]
    assert abs(mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] - taken) <= 81
    assert mixed.groupBy("text").count().agg(F.max("count")).first()[0] == 2
    assert corpus_pipeline.run(spark, path).where("doc_id is null").count() > 0


def test_an_empty_table_passes_through(spark, tmp_path):
    stored(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
