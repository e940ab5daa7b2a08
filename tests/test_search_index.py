"""A search index that grows by segments scores like one built in one go."""

from __future__ import annotations

import glob
import os

from tessera.operators.search import build_index, extend_index, match_phrase, match_terms, store_index

FIELDS = ["title", "body"]


def test_scores_of_an_extended_index(spark, scratch):
    texts = ["red fox", "a red red door", None, "the fox and the red fox", "blue door", "red", "", "fox fox red fox"]
    docs = spark.createDataFrame([(i, t, None if i == 5 else f"{t} again") for i, t in enumerate(texts)], "id bigint, title string, body string")
    whole = store_index(build_index(docs, "id", FIELDS), f"{scratch}/whole")
    path = f"{scratch}/grown"
    store_index(build_index(docs.filter("id < 4"), "id", FIELDS), path)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    # The second load repeats two documents, one of them with another text.
    grown = extend_index(docs.filter("id >= 3").union(spark.createDataFrame([(0, "other", "text")], docs.schema)), path, "id", FIELDS)
    assert before == {f: os.stat(f).st_mtime_ns for f in before}
    for field in FIELDS:
        for search in (lambda i: match_terms(i, field, ["red", "fox"]), lambda i: match_phrase(i, field, ["red", "fox"])):
            assert sorted(map(tuple, search(grown).collect())) == sorted(map(tuple, search(whole).collect()))
    files = len(glob.glob(f"{path}/**/*.parquet", recursive=True))
    extend_index(docs, path, "id", FIELDS)
    assert len(glob.glob(f"{path}/**/*.parquet", recursive=True)) == files


def test_words_are_grouped_without_a_shuffle_of_their_own(spark):
    """Only the texts are dealt out, by document; their words take many times the room."""
    docs = spark.createDataFrame([(1, "b a b", None), (2, "", "c")], "id bigint, title string, body string")
    postings = build_index(docs, "id", ["title", "body"]).postings
    assert sorted((r.field, r.term, r.id, r.tf, r.positions) for r in postings.collect()) == [
        ("body", "c", 2, 1, [0]), ("title", "a", 1, 1, [1]), ("title", "b", 1, 2, [0, 2])]
    plan = postings._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and "hashpartitioning(field" not in plan
