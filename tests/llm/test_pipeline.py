"""The corpus pipeline on made-up documents: what goes, what stays, and odd rows."""

import corpus_pipeline
import pytest
from tests.llm.conftest import prose

LEAK = "which of these rivers flows north through the old capital before it meets the western sea near the harbour"


@pytest.fixture(scope="module")
def folder(spark, clashing, tmp_path_factory):
    top = str(tmp_path_factory.mktemp("corpus"))
    base = clashing.select("doc_id", "text", "lang", "source", "n_chars")
    added = [(5000 + i, f"{prose(900 + i, 80)} you plunkard {prose(i, 20)}" if i < 40 else prose(900 + i, 90), "en", "s", 9) for i in range(160)]
    added += [(6000, f"{prose(7000, 90)} {LEAK}", "en", "s", 9), (6001, f"{prose(7001, 90)} mail me@example.com", "en", "s", 9)]
    base.union(spark.createDataFrame(added, base.schema)).write.parquet(f"{top}/documents.parquet")
    spark.createDataFrame([(5000 + i, 1, int(i < 40)) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{top}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{top}/benchmark.parquet")
    return top


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        ids[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert not ids["toxicity"] & set(range(5000, 5040)) and set(range(5040, 5160)) <= ids["toxicity"]
    assert len(ids["near_duplicates"] & set(range(1000, 1040))) == 1 and set(range(5040, 5160)) <= ids["near_duplicates"]
    assert ids["near_duplicates"] - ids["benchmark_decontamination"] == {6000}
    assert docs.where("doc_id = 6001").first()["text"].endswith("mail [EMAIL]")


def test_run_packs_what_stays(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("doc_id = 6001").count() >= 1 and packed.where("doc_id in (5000, 6000)").count() == 0
