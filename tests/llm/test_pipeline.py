import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables(spark, scratch):
    """Made-up documents, labels with invented insults, and one benchmark item."""
    say = lambda k, n=60: " ".join(f"w{(i * k * 7919) % 10007}" for i in range(1, n))
    item = " ".join(f"q{i}" for i in range(20))
    texts = [f"{say(i)} blarg snorf" if i < 20 else say(i) for i in range(1, 80)]
    texts += [say(50), say(50).replace(" ", "  "), say(51, 59), f"{say(90)} {item}", f"{say(91, 2000)} {item}", None, ""]
    docs = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts, 1)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 20)) for i in range(1, 60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_drops_what_it_should(spark, tables):
    rows = {r.doc_id: r.text for r in corpus_pipeline.run(spark, tables).collect()}
    original = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    # Toxic ones, the copies of 50 and 51, the document that is a quarter benchmark text, one of the two empty texts.
    assert set(original) - set(rows) == {*range(1, 20), 80, 81, 82, 83, 86}
    assert all(original[i] == t for i, t in rows.items())


def test_stages_take_empty_tables(spark, tables):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
