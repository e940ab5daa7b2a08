"""Each stage of the corpus pipeline on small, made-up rows: clashing column names, repeated ids, missing values."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, source string, _word int, _bits string, _gone int, _doc string, _runs int, removed_lines int"


def prose(n: int, seed: int) -> str:
    """Made-up words, ten to a line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "a", 1, "b", 2, "c", 3, 4) for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory) -> str:
    """Labels that call every fifth text toxic, one benchmark item, and documents for a whole run."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(60, i) + (" grobolix grobolat" if i % 5 == 0 else "")) for i in range(200)]
    table(spark, [*docs, (None, None), (500, ""), (501, docs[1][1]), (502, prose(30, 900) + "\n" + prose(20, 901))]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", prose(20, 901))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df) -> list:
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in df.collect())


def test_toxic_documents_go(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, base_dir)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert ids == {i for i in range(200) if i % 5} | {None, 500, 501, 502}


def test_later_copies_of_line_runs_go(spark, base_dir):
    shared = prose(60, 1)
    docs = table(spark, [(1, shared), (2, f"own words\n{shared}"), (2, "another text"), (3, shared), (None, None), (4, "")])
    left = corpus_pipeline.drop_repeated_lines(spark, docs, base_dir)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (1, shared), (2, "another text"), (2, "own words"), (4, "")]
    assert left.filter("_word <> 1 or _doc <> 'c' or removed_lines <> 4").isEmpty()


def test_one_near_copy_stays(spark, base_dir):
    one, other = prose(200, 2), prose(50, 3)
    docs = table(spark, [(7, one), (8, one + " more"), (9, other), (9, other), (9, prose(40, 4)), (None, one), (10, None)])
    left = corpus_pipeline.drop_near_copies(spark, docs, base_dir)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(7, one), (9, other), (9, prose(40, 4)), (0, one), (10, "")])


def test_benchmark_passages_go(spark, base_dir):
    docs = table(spark, [(1, "x " + prose(20, 901)), (2, prose(20, 5)), (None, None), (3, "")])
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, base_dir)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, 2, 3}


def test_whole_run_plans_the_clean_documents(spark, base_dir):
    plan = {r.doc_id: r for r in corpus_pipeline.run(spark, base_dir).collect()}
    assert set(plan) == {i for i in range(200) if i % 5} | {None, 500}
    assert sum(r.taken for r in plan.values()) == pytest.approx(plan[1].target, rel=0.02)
