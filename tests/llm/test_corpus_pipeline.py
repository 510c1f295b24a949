"""The whole pipeline on small made-up tables: which documents remain."""

import corpus_pipeline

CLEAN = "The {0} river rises in the {0} hills and runs through {0} meadows before it meets the sea near the old {0} harbour wall ."
ITEM = "which of these seven planets turns around its own axis in the opposite direction of all the others"


def write_tables(spark, root, docs, schema="doc_id long, text string, lang string, source string, n_chars int, key string"):
    full = [(doc_id, text, "en", "a", None if text is None else len(text), "x") for doc_id, text in docs]
    spark.createDataFrame(full, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(1000, 1060)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, "Paris"), (3, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def after_stages(spark, root, names):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        if name in names:
            docs = stage(spark, docs, root)
    return docs


def test_different_texts_stay_and_copies_and_leaks_go(spark, root):
    docs = [(1, CLEAN.format("northern")), (2, CLEAN.format("northern")), (3, CLEAN.format("southern") + " Paris"), (4, f"Answer this : {ITEM} , she said"),
            (5, "One of two texts with a shared id , about winter gardens"), (5, "Another of them , which tells of summer trains and tunnels"),
            (5, "Another of them , which tells of summer trains and tunnels"), (None, None), (6, ""), (7, None)]
    write_tables(spark, root, docs)
    left = after_stages(spark, root, ("near_duplicates", "benchmark_decontamination"))
    assert left.columns == spark.read.parquet(f"{root}/documents.parquet").columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in left.collect())) == sorted(
        {(1, docs[0][1]), (3, docs[2][1]), (5, docs[4][1]), (5, docs[5][1]), (0, ""), (6, "")})


def test_all_stages_run_on_odd_and_on_no_rows(spark, root, odd_rows):
    write_tables(spark, f"{root}/odd", odd_rows)
    packed = corpus_pipeline.run(spark, f"{root}/odd")
    assert {r.doc_id for r in packed.select("doc_id").collect()} >= {None, 4, 5, 6, 8, 9}
    write_tables(spark, f"{root}/none", [])
    assert corpus_pipeline.run(spark, f"{root}/none").count() == 0
