"""The corpus pipeline over a few documents made up for the test."""

import os
import random

import corpus_pipeline
from gridmart import runtime


def test_stages_keep_clean_documents_and_columns(spark):
    draw = random.Random(9)
    prose = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))
    item = prose(40)
    rows = [(i, prose(120) + (" zzinsult" if i % 4 == 3 else "") + "\nAll rights reserved", "en", f"s{i % 12}")
            for i in range(160)]
    rows += [(200, rows[0][1], "en", "s1"), (201, prose(30) + " " + item, None, "s2"), (202, None, None, None),
             (203, "", "en", None)]
    wanted = "doc_id long, text string, lang string, source string, n_chars long, id string"
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "other") for r in rows], wanted)
    folder = runtime.new_run_dir(spark, "corpus")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(120)], "doc_id long, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    clean = {i for i in range(160) if i % 4 != 3}
    after = {"toxicity": clean | {200, 201, 202, 203}, "line_dedup": clean | {200, 201, 202, 203},
             "near_duplicates": clean | {201, 202}, "decontamination": clean | {202}}
    runs = os.path.dirname(folder)
    for name, stage in corpus_pipeline.STAGES:
        docs = runtime.cut_lineage(stage(spark, docs, folder))
        if name in after:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "id"]
            kept = {r.doc_id for r in docs.collect()}
            assert kept == after[name], name
        assert stage(spark, docs.select(*docs.columns[:6]).limit(0), folder).count() == 0
    assert docs.where("repeats < 1").count() == 0 and docs.count() > 0

    before = set(os.listdir(runs))
    whole = corpus_pipeline.run(spark, folder)
    assert sorted(map(str, whole.collect())) == sorted(map(str, docs.collect()))
    assert [name.partition("-")[0] for name in set(os.listdir(runs)) - before] == ["corpus"]
