import corpus_pipeline
from tests.llm.samples import odd_documents


def test_stages_handle_odd_rows_and_keep_columns(spark, data_root, tmp_path):
    docs = odd_documents(spark)
    tables = str(data_root / "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        path = str(tmp_path / name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
    # the three empty texts and the three copies each leave one document
    assert docs.count() == 6
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.where("piece = 0").count() == 6


def test_the_pipeline_runs_on_stored_tables(spark, data_root):
    packed = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert 100 < packed.where("piece = 0").count() <= 200


def test_rows_that_surely_stay_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("struct(id, 'text' as text) as row", "struct(nullif(id, 7) as doc_id, id as at) as key")
    dropped = rows.where("row.id in (7, 8)").selectExpr("key as dropped")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many to broadcast
    try:
        kept = corpus_pipeline._without(rows, dropped)
        found, plan = sorted(r["id"] for r in kept.collect()), kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == [i for i in range(1000) if i not in (7, 8)]
    assert "BroadcastHashJoin" in plan and "Union" in plan
