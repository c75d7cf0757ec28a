"""The whole corpus run on a small table with planted cases; all texts and secrets here are made up."""

import random

import pytest

import corpus_pipeline

WORDS = ["".join(random.Random(i).choices("abcdefghijklmnoprstuvw", k=3 + i % 7)) for i in range(900)]
INSULTS = ["zounderkite", "mumblecrust", "gnashgab"]


def prose(seed, n=90):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts 0-199, toxic ones 200-259, copies 300-303 of text 0, a benchmark item in 310, a secret in 320, odd rows from 330."""
    folder = tmp_path_factory.mktemp("corpus")
    item = prose(7001, 40)
    toxic = {i: prose(i, 60) + " " + " ".join(random.Random(i).choices(INSULTS, k=12)) + " " + prose(-i, 20) for i in range(200, 260)}
    texts = {i: prose(i) for i in range(200)} | toxic | {i: prose(0) for i in range(300, 304)}
    texts |= {310: f"{prose(310)} {item} {prose(311)}", 320: f"{prose(320)} password = hunter2hunter2 {prose(321)}", 330: None, 331: "", 332: prose(332, 20_000)}
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, item), (2, prose(7002, 40)), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(spark, stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        seen.append({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})
    clean, single, unleaked, redacted = seen
    dropped = set(texts) - set(clean)
    assert len(dropped & set(range(200, 260))) >= 57 and len(dropped - set(range(200, 260))) <= 4
    empty = {330, 331} & set(clean)
    assert set(clean) - set(single) == ({300, 301, 302, 303} & set(clean)) | (empty - {min(empty, default=0)})
    assert set(single) - set(unleaked) == {310}
    assert set(redacted) == set(unleaked)
    assert "hunter2" not in redacted[320] and "[secret]" in redacted[320]
    assert all(redacted[i] == unleaked[i] for i in redacted if i != 320)


def test_dropping_near_duplicates_broadcasts_nothing(spark, tables):
    single = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tables[0]}/documents.parquet"), tables[0])
    single.collect()
    assert "Broadcast" not in single._jdf.queryExecution().executedPlan().toString()


def test_run_packs_every_kept_document(spark, tables):
    folder, _ = tables
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "start", "length", "sequence_id", "offset"} <= set(pieces.columns)
    rows = pieces.select("doc_id", "start", "length", "sequence_id", "offset").collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == ends.get(r["doc_id"], 0)
        ends[r["doc_id"]] = r["start"] + r["length"]
        assert r["offset"] + r["length"] <= 1024
    assert 310 not in ends and 320 in ends and 332 in ends and not {300, 301, 302, 303} & set(ends)


def test_empty_tables_give_an_empty_result(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
