"""Every operator and pipeline stage on empty tables and on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (decontamination, langid, mixing, near_copies, near_vectors, personal_data, queries, repeats,
                         sharding, toxicity, warc)


def labels(spark):
    return spark.createDataFrame([(1, 0), (15, 1), (15, None), (None, 1), (6, 0)], "doc_id long, toxic int")


def items(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "short one"), (None, "a b c d e f")], "item_id long, text string")


OPERATORS = {
    "decontamination": lambda s, d: decontamination.find_matches(d, items(s)),
    "languages": lambda s, d: langid.identify_documents(d),
    "personal data": lambda s, d: personal_data.find_personal_data(d),
    "repeats": lambda s, d: repeats.remove_repeats(d),
    "sharding": lambda s, d: sharding.shard_documents(d, queries.SHARDS),
    "mixing": lambda s, d: mixing.plan_mix(d),
    "toxicity": lambda s, d: toxicity.score_documents(d, labels(s)),
    "near copies": lambda s, d: near_copies.find_near_copies(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator(spark, odd_documents, name):
    assert OPERATORS[name](spark, odd_documents.limit(0)).count() == 0
    found = OPERATORS[name](spark, odd_documents)
    if name != "decontamination":
        want = odd_documents.groupBy("doc_id").count().collect()
        assert {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()} == \
            {r.doc_id: r["count"] for r in want}
    else:
        assert found.count() == 0


def test_empty_benchmark_matches_nothing(spark, odd_documents):
    none = items(spark).limit(0)
    assert decontamination.find_matches(odd_documents, none).count() == 0
    assert decontamination.remove_matches(odd_documents, none).count() == odd_documents.count()


def test_texts_of_a_source_without_words_are_not_taken(spark):
    rows = [(1, "a", None), (2, "a", " "), (3, None, "one two"), (3, None, "one two")]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.doc_id for r in mixed} <= {3} and len(mixed) % 2 == 0


@pytest.mark.parametrize("number", range(5))
def test_stage(spark, odd_documents, number, small_dir):
    name, stage = corpus_pipeline.STAGES[number]
    assert stage(spark, odd_documents.limit(0), small_dir).count() == 0
    out = stage(spark, odd_documents, small_dir)
    assert out.columns == odd_documents.columns
    texts = {r.text for r in out.select("text").collect()}
    assert texts <= {r.text for r in odd_documents.select("text").collect()}
    if name == "identify languages":
        assert None not in texts and "" not in texts and "12 34" not in texts and "A." in texts


def test_large_ids_beside_a_null_id_stay_exact(spark):
    ids = [2**60, 2**60 + 1, 2**60 + 2, None]
    documents = spark.createDataFrame([(i, "one same text of some words") for i in ids], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in repeats.remove_repeats(documents).collect()} == set(ids)
    assert {(r.doc_id, r.component_id) for r in near_copies.find_near_copies(documents).collect()} == {(i, 2**60) for i in ids}
    pages = documents.selectExpr("doc_id as page_id", "'http://a.example.com' as url", "text as html")
    assert {(r.page_id, r.refers_to) for r in warc.archive_pages(pages).collect()} == \
        {(i, None if i == 2**60 + 2 else 2**60 + 2) for i in ids}


def test_odd_pages(spark):
    # Made-up pages for the test.
    rows = [(1, None, None), (2, "", ""), (3, "http://a.example.com/x y", "same"), (4, "http://b.example.com", "same"),
            (4, "http://b.example.com", "same"), (5, "http://[bad", "<p>\r\n\r\nWARC/1.1\r\n</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("file", F.lit("x"))
    assert warc.archive_pages(pages.limit(0)).count() == 0
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect())
    assert found == [(1, 0, "revisit", 2), (2, 0, "response", None), (3, 4, "revisit", 4), (4, 4, "response", None),
                     (4, 4, "response", None), (5, 21, "response", None)]


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None),
            (6, None, 1), (7, [], 1), (8, [0.0, 0.0], 1), (9, [1.0, None], 1), (10, [1.0, float("nan")], 1), (11, [1.0, 0.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit(0))
    assert near_vectors.find_near_vectors(vectors.limit(0)).count() == 0
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.find_near_vectors(vectors).collect()}
    assert found == {i: (0, i, True) for i in range(4, 12)} | {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
