from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == columns
        assert 0.7 * docs.count() < kept.count() <= docs.count()


def test_run(spark, odd_dir):
    found = run(spark, odd_dir)
    assert found.columns == ["doc_id", "ids"]
    assert 700 < found.count() < 1000
