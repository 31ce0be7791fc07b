"""The stages together: order, columns and what each leaves behind."""

import os

import corpus_pipeline


def test_stages_on_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/odd/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{corpus_pipeline.new_run_dir(spark, 'pipeline-test')}/docs"
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    packed = corpus_pipeline.packing(spark, docs, "")
    sizes = [r.n for r in packed.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "n").collect()]
    assert max(sizes) == 2048 and sum(sizes) > 0.9 * 2048 * len(sizes)
