import corpus_pipeline

from .rows import odd_documents, prose


def test_copies_are_judged_by_four_fifths_of_five_word_shingles(spark):
    words = [f"word{i}" for i in range(200)]
    other = [f"other{i}" for i in range(200)]
    docs = spark.createDataFrame([
        (1, " ".join(words)), (2, " ".join(words + [f"added{i}" for i in range(44)])),  # 196 of 240 shingles
        (3, " ".join(other)), (4, " ".join("new" + w if i % 40 == 20 else w for i, w in enumerate(other))),  # 171 of 221
    ], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3, 4}


def test_all_stages_on_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(4, 0, 1), (5, 0, 1), (None, None, None)], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([(1, prose(2, 40)), (2, None), (3, "")], "item_id long, text string")
    for name, rows, kept in (("odd", docs, {1, 2, 3, 6, 7, 8}), ("empty", docs.limit(0), set())):  # 4 is quoted, 5 and 9 are copies
        for table, df in (("documents", rows), ("labels", labels), ("benchmark", items)):
            df.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/{name}").select("doc_id").collect()} == kept
