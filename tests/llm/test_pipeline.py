"""The stages one after the other on small documents, against what each must keep."""

import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
sys.path.insert(0, str(Path(__file__).parents[2]))
import corpus_pipeline as P
from corpus import documents


def test_every_clean_document_reaches_a_sequence(spark, tmp_path):
    rows = documents(3)
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in P.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    given = dict(rows)
    good, single, cut = (kept[name] for name, _ in P.STAGES[:3])
    assert all(given[i] == t for i, t in good.items()) and all(good[i] == t for i, t in single.items())
    assert set(cut) <= set(single) < set(good) and any(cut[i] != single[i] for i in cut)
    assert all(len((given[i] or "").split()) >= 20 for i in good)
    packed = P.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(cut)
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("n != end or n > 4096").count() == 0


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
