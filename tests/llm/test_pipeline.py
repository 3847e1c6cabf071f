"""The whole pipeline over the small tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from phylloscope.llm.components import write_table


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, sf001), name)
        counts.append(docs.count())
        assert docs.columns == columns or name == "encode"
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > counts[0] / 2
    assert docs.where("n_tokens != size(ids)").count() == 0


def test_one_changed_word_in_fifty_is_a_near_copy(spark, sf001):
    words = [f"word{i}" for i in range(50)]
    # 41 of 51 shingles of 5 words are shared, and 45 of 51 of 3 words.
    texts = [" ".join(words), " ".join([*words[:25], "changed", *words[26:]]), " ".join(words[:30])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, sf001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_odd_documents_pass_every_stage(spark, sf001, tmp_path):
    rows = [(1, None), (2, ""), (3, " "), (4, "token=abcdefgh1 " * 3), (5, "token=abcdefgh1 " * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS set", "2 AS n", "3 AS _id")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated,
                  corpus_pipeline.remove_secrets):
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), sf001).count() == 0
        left = {r.doc_id: r.text for r in kept.collect()}
        assert left.keys() >= {1, 2, 3, 4} and left[1] is None and left[2] == ""
    assert "token" not in left[4]
    assert corpus_pipeline.encode(spark, docs, sf001).where("n_tokens = 0").count() == 2


def test_without_labels_all_documents_are_kept(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, None), (2, "Some text.")], "doc_id long, text string")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 2
