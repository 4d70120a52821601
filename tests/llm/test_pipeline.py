import zlib

import corpus_pipeline


def test_stages_filter_and_keep_columns(spark, scratch):
    # Made-up documents and labels.
    clean = [" ".join(f"{a}{b}" for b in ("lor", "mis", "tan", "ved", "qua", "rem")) for a in "bcdfghjklmnp"]
    text = "\n".join(clean)
    rows = [
        (1, text, "x"), (2, text, "x"), (3, "What an idiot, you moron, you loser. " + text[:300], "x"), (4, "# " * 90, "x"),
        (5, text[::-1] + " mail someone@example.org", "x"), (6, None, "x"), (7, "", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(3, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "n_words"]
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept == {"quality": [1, 2, 3, 5], "toxicity": [1, 2, 5], "near_copies": [1, 5], "personal_data": [1, 5]}
    assert "[EMAIL]" in docs.where("doc_id = 5").first().text
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {1, 5}
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
