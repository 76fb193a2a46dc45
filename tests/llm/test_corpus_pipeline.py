"""The corpus pipeline on a small table of made-up documents."""

import random

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, scratch):
    rng = random.Random(8)
    common = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(common, k=n))

    item = prose(30)
    texts = {1: prose(120), 2: prose(150), 4: prose(80) + " " + item + " " + prose(80),
             5: prose(60) + " password = Invented123456 " + prose(60), 6: None, 7: "", 8: "same " * 300}
    texts[3] = texts[2]
    # No n_chars, nulls, and columns named like those that operators add.
    rows = [(k, t, None, "x", 1.5) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, score double")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        out = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert out.columns == docs.columns
        docs = out
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
        if name == "secret scan":
            assert not out.filter("text like '%Invented123456%'").count()
    assert kept["quality rules"] == {1, 2, 3, 4, 5}
    assert kept["near duplicates"] == {1, 2, 4, 5}
    assert kept["benchmark decontamination"] == kept["secret scan"] == kept["packing"] == {1, 2, 5}
