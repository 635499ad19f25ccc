from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root, documents):
    tables = f"{data_root}/sf0.001"
    for docs in (spark.read.parquet(f"{tables}/documents.parquet"), documents, documents.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, tables).schema.names == docs.schema.names


def test_pipeline_packs_what_is_left(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    n = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert 0.5 * n < packed.select("doc_id").distinct().count() < n
