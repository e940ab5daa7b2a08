"""Hand-built boundary cases: temporal ties and edges, hashing, JSON baskets, buckets, search,
edits, numbering, skew handling, snapshots, incremental loads and key ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.keys import surrogate_key, vault_hash
from tessera.operators.edits import delete_where, patch_rows, upsert_rows
from tessera.operators.joins import point_in_time_join
from tessera.operators.search import build_index, match_phrase, match_terms, query_terms, store_index
from tessera.operators.warehouse import incremental_append, scd2_dimension, snapshot_scd2
from tessera.operators.windows import dense_row_ids
from tessera.plans.shop import basket_elements
from tessera.functions.keys import business_number, surrogate_key
from tessera.operators.edits import load_history

T = dt.datetime


def test_scd2_ties_and_returning_attributes(spark):
    log = spark.createDataFrame(
        [(1, "A", T(2024, 1, 1)), (1, "B", T(2024, 2, 1)), (1, "A", T(2024, 3, 1)), (1, "A", T(2024, 3, 1)),
         (2, "X", T(2024, 1, 1)), (2, "Y", T(2024, 1, 1))],
        "id long, attr string, ts timestamp_ntz")
    dim = scd2_dimension(log, ["id"], "ts", ["attr"]).withColumn("k", surrogate_key("attr"))
    rows = sorted((r.id, r.attr, r.valid_from, r.valid_to) for r in dim.collect())
    end = T(2199, 12, 31)
    assert rows == [(1, "A", T(2024, 1, 1), T(2024, 2, 1)), (1, "A", T(2024, 3, 1), end),
                    (1, "B", T(2024, 2, 1), T(2024, 3, 1)),
                    (2, "X", T(2024, 1, 1), T(2024, 1, 1)), (2, "Y", T(2024, 1, 1), end)]
    keys = {r.attr: set() for r in dim.collect()}
    for r in dim.collect():
        keys[r.attr].add(r.k)
    assert len(keys["A"]) == 1


def test_point_in_time_boundaries(spark):
    dim = spark.createDataFrame([(1, "v1", T(2024, 1, 1), T(2024, 2, 1)), (1, "v2", T(2024, 2, 1), T(2199, 12, 31))],
                                "did long, v string, vf timestamp_ntz, vt timestamp_ntz")
    facts = spark.createDataFrame([(1, T(2023, 12, 31)), (1, T(2024, 1, 1)), (1, T(2024, 2, 1))],
                                  "fid long, ts timestamp_ntz")
    out = point_in_time_join(facts, dim, [("fid", "did")], "ts", "vf", "vt")
    assert sorted((r.ts, r.v) for r in out.collect()) == [(T(2024, 1, 1), "v1"), (T(2024, 2, 1), "v2")]


def test_vault_hash_rules(spark):
    df = spark.createDataFrame([(" ab ", "x", None, ""), ("AB", "x", None, None), ("x", "AB", None, None)],
                               "a string, b string, c string, d string")
    rows = df.select(vault_hash("a", "b").alias("ab"), vault_hash("c", "d").alias("cd"),
                     vault_hash("c").alias("c_only")).collect()
    assert rows[0]["ab"] == rows[1]["ab"]
    assert rows[2]["ab"] != rows[1]["ab"]
    assert rows[0]["cd"] is None and rows[0]["c_only"] is None
    null_vs_empty = spark.createDataFrame([(None, "x"), ("", "x")], "a string, b string")
    keys = [r[0] for r in null_vs_empty.select(surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1]


def test_basket_parsing(spark):
    # Made-up baskets covering the malformed forms.
    orders = spark.createDataFrame(
        [(1, 7, '[{"product_id": 3, "quantity": 2}, {"product_id": 3, "quantity": "2"}]', T(2024, 1, 1)),
         (2, 7, "[]", T(2024, 1, 1)), (3, 7, None, T(2024, 1, 1)), (4, 7, '[{"product_id": 1', T(2024, 1, 1)),
         (5, 7, '{"product_id": 1}', T(2024, 1, 1)), (6, 7, '[{"quantity": 1.0}]', T(2024, 1, 1))],
        "order_id long, user_id long, items string, created_at timestamp_ntz")
    elements, quarantine = basket_elements(orders)
    got = sorted((r.order_id, r.position, r.product_id, r.quantity) for r in elements.collect())
    assert got == [(1, 1, 3, 2), (1, 2, 3, None), (6, 1, None, None)]
    assert sorted(r.order_id for r in quarantine.collect()) == [4, 5]


def test_phrase_search_rules(spark):
    # Made-up documents for phrase matching.
    docs = spark.createDataFrame(
        [(1, "The museum, the Museum!", "x"), (2, "museum the", "y"), (3, "the", "museum"), (4, "café museum", None),
         (5, "the the museum", "z")],
        "doc_id long, body string, title string")
    index = build_index(docs, "doc_id", ["body", "title"])
    phrase = {r.doc_id: r.phrase_count for r in match_phrase(index, "body", query_terms(spark, "the museum")).collect()}
    assert phrase == {1: 2, 5: 1}
    repeated = match_phrase(index, "body", query_terms(spark, "the the")).collect()
    assert [r.doc_id for r in repeated] == [5]
    accents = match_terms(index, "body", query_terms(spark, "cafe")).collect()
    assert accents == []
    assert match_terms(index, "body", query_terms(spark, "")).collect() == []


def test_edits(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 7)], "k long, name string, n int")
    kept = sorted(r.k for r in delete_where(target, F.col("n") > 6).collect())
    assert kept == [1, 2]
    patches = spark.createDataFrame([(1, None), (9, 1)], "k long, n int")
    patched = sorted((r.k, r.n) for r in patch_rows(target, patches, ["k"], ["n"]).collect())
    assert patched == [(1, None), (2, None), (3, 7)]
    batch = spark.createDataFrame([(2, "B", 1), (4, "d", 2)], "k long, name string, n int")
    once = upsert_rows(target, batch, ["k"])
    twice = upsert_rows(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_dense_row_ids_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), F.col("id"))
    ids = dense_row_ids(df, [F.col("g").asc(), F.col("id").desc()], id_col="rid", num_partitions=5)
    rows = sorted((r.rid, r.g, r.id) for r in ids.collect())
    assert [r[0] for r in rows] == list(range(1, 1001))
    assert [(r[1], r[2]) for r in rows] == sorted(((g, i) for g, i in ((i % 7, i) for i in range(1000))),
                                                  key=lambda x: (x[0], -x[1]))


def test_snapshot_history_against_brute_force(spark):
    cols = "k long, v string, updated_at timestamp_ntz"
    extracts = [
        (T(2025, 1, 1), [(1, "a", T(2024, 1, 1)), (2, "b", T(2024, 1, 1))]),
        (T(2025, 2, 1), [(1, "a2", T(2024, 6, 1)), (2, "b-changed-same-time", T(2024, 1, 1))]),
        (T(2025, 3, 1), [(2, "b3", T(2024, 7, 1))]),
        (T(2025, 4, 1), [(1, "a4", T(2024, 8, 1)), (2, "b3", T(2024, 7, 1))]),
    ]
    history = None
    for run_ts, rows in extracts:
        current = spark.createDataFrame(rows, cols)
        history = snapshot_scd2(history, current, "k", "updated_at", F.lit(run_ts).cast("timestamp_ntz"))
        history = spark.createDataFrame(history.collect(), history.schema)
    got = sorted((r.k, r.v, r.valid_from, r.valid_to) for r in history.collect())
    assert got == [(1, "a", T(2024, 1, 1), T(2024, 6, 1)), (1, "a2", T(2024, 6, 1), T(2025, 3, 1)),
                   (1, "a4", T(2024, 8, 1), None),
                   (2, "b", T(2024, 1, 1), T(2024, 7, 1)), (2, "b3", T(2024, 7, 1), None)]


def test_incremental_append_marks(spark, scratch):
    target = f"{scratch}/fact"
    first = spark.createDataFrame([(1, T(2024, 1, 2))], "id long, ts timestamp_ntz")
    assert incremental_append(first, target, "ts") == 1
    later = spark.createDataFrame([(2, T(2024, 1, 2)), (3, T(2024, 1, 1)), (4, T(2024, 1, 3))],
                                  "id long, ts timestamp_ntz")
    assert incremental_append(later, target, "ts") == 1
    assert incremental_append(later, target, "ts") == 0
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 4]


def test_surrogate_keys_tell_parts_and_nulls_apart(spark):
    rows = [("a||b", "c"), ("a", "b||c"), (None, "c"), ("<null>", "c"), ("n", "c"), ("", "c")]
    keys = spark.createDataFrame(rows, "x string, y string").select(surrogate_key("x", "y")).distinct()
    assert keys.count() == len(rows)


def test_business_numbers_keep_all_digits(spark):
    row = spark.sql("SELECT 600000000L AS o, 15000000L AS c, DATE'2024-03-09' AS d").select(business_number(["o", "c"], "d")).first()
    assert int(row[0]) == 6000000001500000020240309


def test_loads_without_changes_have_a_history_row(spark):
    log = spark.createDataFrame([(1, "insert"), (3, "delete")], "load_id int, op string")
    loads = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "load_id int, loaded_at int")
    rows = load_history(log, loads).orderBy("load_id").collect()
    assert [(r.load_id, r.parent_load_id, r.total_rows) for r in rows] == [(1, None, 1), (2, 1, 1), (3, 2, 0)]


def test_partition_rewrite_leaves_untouched_partitions_alone(spark, scratch):
    import glob
    import os

    from tessera.sources.lake import rewrite_partitions

    schema = "k long, n int, kind string"
    table, staged = f"{scratch}/table", f"{scratch}/staged"
    spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (3, 3, "c")], schema).write.partitionBy("kind").parquet(table)
    untouched = {p: os.path.getmtime(p) for p in glob.glob(f"{table}/kind=c/*.parquet")}
    current = spark.read.schema(schema).parquet(table).filter(F.col("kind").isin("a", "b"))
    moved = current.withColumn("kind", F.lit("b")).withColumn("n", F.col("n") + 10)
    moved.write.parquet(staged)
    rewrite_partitions(spark, table, schema, "kind", spark.read.schema(schema).parquet(staged), ["a", "b"])
    after = sorted((r.k, r.n, r.kind) for r in spark.read.schema(schema).parquet(table).collect())
    assert after == [(1, 11, "b"), (2, 12, "b"), (3, 3, "c")]
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{table}/kind=c/*.parquet")} == untouched


def test_postings_of_one_field_have_several_writers(spark, scratch):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("all"), F.col("id")).alias("body"))
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"      # would join the few rows of this test
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        index = store_index(build_index(docs, "doc_id", ["body"]), scratch)
    finally:
        spark.conf.set(adaptive, before)
    rows = [r["count"] for r in index.postings.filter("term = 'all'").groupBy(F.input_file_name()).count().collect()]
    assert len(rows) > 1 and sum(rows) == 200
