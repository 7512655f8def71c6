"""The corpus pipeline on made-up documents: what each stage drops, changes and keeps."""

import os

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    words = [f"word{i}" for i in range(400)]
    texts = {1: " ".join(words[:100]), 2: " ".join(words[:100]), 3: " ".join(words[200:240]), 4: None, 5: "",
             6: "my password = hunter42x", 7: " ".join(words[300:])}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(None, "no id", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words[205:235]))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, scratch_dir)
        assert docs.columns == before
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept == {1: texts[1], 4: None, 5: "", 6: "my [SECRET]", 7: texts[7], None: "no id"}
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert encoded.keys() == kept.keys() and encoded[4].n_tokens == 0 and len(encoded[7].ids) == encoded[7].n_tokens


def test_documents_of_a_similarity_of_four_fifths_are_reduced(spark, scratch_dir):
    words = [f"word{i}" for i in range(100)]
    near = words[:30] + ["x"] + words[31:60] + ["y"] + words[61:]  # 86 of 106 shingles in common
    far = words[:20] + ["p"] + words[21:50] + ["q"] + words[51:80] + ["r"] + words[81:]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, near, far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()} == {0, 2}


def test_repeated_rows_are_reduced_to_one(spark, scratch_dir):
    rows = [(1, "one text"), (1, "one text"), (2, None), (2, None), (3, ""), (4, ""), (None, "one text"),
            (None, "no id"), (None, "no id"), (None, "another")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()]
    assert sorted(kept, key=str) == sorted([(1, "one text"), (2, None), (3, ""), (4, ""), (None, "no id"), (None, "another")], key=str)
