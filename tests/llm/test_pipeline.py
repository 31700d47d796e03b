from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_repeats, keep_one_of_each, run


def test_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in STAGES[:-1]:
        found = stage(spark, docs, sf_small)
        assert dict(found.dtypes) == dict(docs.dtypes) and found.columns == docs.columns
        assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_whole_run_keeps_most_documents(spark, sf_small):
    n = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    rows = run(spark, sf_small).collect()
    assert 0.5 * n < len(rows) < n and all(r.n_tokens == len(r.ids.split()) for r in rows)


def test_groups_keep_their_least_document_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (3, "a b c d"), (None, "a b c d"), (9, "x y")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in keep_one_of_each(spark, docs, "").collect()) == [0, 3, 9]


def test_repeated_passages_go_and_other_texts_stay_as_they_are(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, passage, 1), (2, f"new\n{passage}", 2), (3, passage, 3), (4, "a\n b", 4), (5, None, 5)],
                                 "doc_id long, text string, n_chars long")
    rows = {r.doc_id: (r.text, r.n_chars) for r in drop_repeats(spark, docs, "").collect()}
    assert rows == {1: (passage, 1), 2: ("new", 3), 4: ("a\n b", 4), 5: (None, 5)}


def test_rows_that_share_an_id_are_told_apart_by_their_text(spark):
    words = [f"w{k}" for k in range(400)]
    base, near, other = " ".join(words), " ".join([*words, "end"]), "something else altogether"
    docs = spark.createDataFrame([(1, base), (2, near), (2, other), (3, other), (3, other), (4, "on its own"), (4, "on its own"),
                                  (0, None), (0, None)], "doc_id long, text string").withColumn("version", F.lit("v1"))
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(0, ""), (1, base), (2, other), (4, "on its own")]


def test_near_duplicates_of_one_id_leave_one(spark):
    words = [f"w{k}" for k in range(400)]
    docs = spark.createDataFrame([(1, " ".join(words)), (1, " ".join([*words, "end"]))], "doc_id long, text string")
    assert keep_one_of_each(spark, docs, "").count() == 1


def test_a_column_named_repeats_stays(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, passage, 1, "a"), (2, f"new {passage}", 2, "b")],
                                 "doc_id long, text string, n_chars long, repeats string")
    rows = drop_repeats(spark, docs, "")
    assert rows.columns == docs.columns
    assert sorted(map(tuple, rows.collect())) == [(1, passage, 1, "a"), (2, "new", 3, "b")]
