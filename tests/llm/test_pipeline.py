"""The corpus pipeline on small tables.  Texts, labels and secrets are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int, place int"


def document(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), "own column", 1, 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    # "zonk" stands for an insult.
    docs = [document(i, " ".join(rng.choices(words, k=30) + ["zonk"] * (i % 6 == 0)), f"s{i % 3}") for i in range(200)]
    copy = " ".join(words[:60])
    docs += [document(300, copy), document(301, copy + " end"), document(302, copy.upper()), document(303, 'password: "hunter22" ' + words[0])]
    docs += [document(400, None), document(401, ""), document(402, "word " * 30_000, None), document(403, " \n"), document(403, " \n")]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def test_each_stage_does_its_part(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        assert name == "packing" or out.columns == docs.columns
        out.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name == "near duplicates":
            assert docs.count() == len(kept[name])
    clean = {i for i in range(200) if i % 6}
    assert set(kept["toxicity"]) == clean | {300, 301, 302, 303, 400, 401, 402, 403}
    assert set(kept["near duplicates"]) == clean | {300, 303, 400, 401, 402, 403}
    redacted = kept["credentials"][303]
    assert "hunter22" not in redacted["text"] and redacted["n_chars"] == len(redacted["text"])
    assert set(kept["source mix"]) == set(kept["packing"]) == set(kept["near duplicates"])


def test_empty_tables_pass_through(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []


def test_run_applies_all_stages(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "bucket", "batch", "row"} <= set(out.columns)
    assert out.count() == out.select("doc_id").distinct().count() == 172
