"""Full-text search over Spark: an inverted index stored as Parquet and BM25 ranking.

Index tables (all keyed by ``field``):

- ``postings``  (field, term, doc id, tf, positions, field_length), written partitioned by field
  and sorted by term within each file, so a query's ``term IN (...)`` filter skips most pages.
  A file holds the postings of some of the documents.
- ``docs``      (field, doc id, field_length) for every document whose field is not null.
- ``fields``    (field, n_docs, total_length, avgdl) and ``terms`` (field, term, df).

A stored index consists of segments. New documents form a segment of their own, and what was stored
before stays untouched. Counts of documents, lengths and terms add up over the segments, so scores
equal those of an index built in one go. A segment counts once its field statistics, which are
written last, are there.

A query filters postings by its few terms, joins the (small, broadcast) statistics of those
terms, aggregates per document once, and ranks the hits with a distributed numbering.

Scoring is BM25 with k1 = 1.2 and b = 0.75 and the non-negative idf
``ln(1 + (N - df + 0.5) / (df + 0.5))``; scores are rounded to 6 places before ranking, and ties
go to the smaller document id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.windows import dense_row_ids
from tessera.session import path_exists

K1 = 1.2
B = 0.75


@dataclass
class SearchIndex:
    postings: DataFrame
    docs: DataFrame
    fields: DataFrame
    terms: DataFrame
    id_col: str


def build_index(df: DataFrame, id_col: str, text_fields: Sequence[str]) -> SearchIndex:
    """Postings and statistics for the text fields of ``df`` (one row per document id)."""
    def per_field(rows: DataFrame) -> DataFrame:
        texts = F.array(*[F.struct(F.lit(f).alias("field"), tokens(f).alias("_toks")) for f in text_fields])
        each = rows.select(id_col, F.explode(texts).alias("_t")).select("_t.field", id_col, "_t._toks").filter("_toks is not null")
        return each.withColumn("field_length", F.size("_toks").cast("int"))

    docs = per_field(df).select("field", id_col, "field_length")
    # Dealt by document while they are short texts, the words need no further shuffle to be grouped. They take many times
    # the room of the texts, so the number of tasks is given, else Spark would choose it by the size of the texts.
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    exploded = per_field(df.select(id_col, *text_fields).repartition(tasks, id_col)).select(
        "field", id_col, "field_length", F.posexplode("_toks").alias("_pos", "term"))
    postings = exploded.groupBy("field", "term", id_col).agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list(F.col("_pos").cast("int"))).alias("positions"),
        F.first("field_length").alias("field_length"))
    return SearchIndex(postings, docs, _field_statistics(docs), _term_statistics(postings), id_col)


def _field_statistics(docs: DataFrame) -> DataFrame:
    return docs.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("field_length").alias("total_length"),
                                     F.avg("field_length").alias("avgdl"))


def _term_statistics(postings: DataFrame) -> DataFrame:
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def _store_segment(index: SearchIndex, path: str, segment: int) -> None:
    spark, order = index.postings.sparkSession, ["field", "term", index.id_col]
    postings, docs = f"{path}/postings/segment={segment}", f"{path}/docs/segment={segment}"
    (index.postings.sortWithinPartitions(*order)
          .write.mode("overwrite").option("compression", "zstd").partitionBy("field").parquet(postings))
    index.docs.write.mode("overwrite").partitionBy("field").parquet(docs)
    # Statistics come from what is stored, so that the texts are not taken apart again for them.
    stored_postings = spark.read.schema(index.postings.schema).parquet(postings)
    (_term_statistics(stored_postings).write.mode("overwrite").partitionBy("field").parquet(f"{path}/terms/segment={segment}"))
    _field_statistics(spark.read.schema(index.docs.schema).parquet(docs)).write.mode("overwrite").parquet(f"{path}/fields/segment={segment}")


def store_index(index: SearchIndex, path: str) -> SearchIndex:
    """Writes the index as the first segment under ``path`` and returns it read back from storage."""
    _store_segment(index, path, 1)
    return open_index(index.postings.sparkSession, path, index.id_col)


def extend_index(df: DataFrame, path: str, id_col: str, text_fields: Sequence[str]) -> SearchIndex:
    """Adds the documents of ``df`` that the index under ``path`` does not hold yet, as a new segment.

    Documents are known by their id; one that is indexed stays as it is. Without new documents, nothing is written.
    """
    spark = df.sparkSession
    index = open_index(spark, path, id_col)
    new = df.join(index.docs.select(id_col).distinct(), id_col, "left_anti")
    if new.filter(" or ".join(f"`{f}` is not null" for f in text_fields)).isEmpty():
        return index
    _store_segment(build_index(new, id_col, text_fields), path, max(_segments(spark, path)) + 1)
    return open_index(spark, path, id_col)


def _segments(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete segments."""
    return [r.segment for r in spark.read.parquet(f"{path}/fields").select("segment").distinct().collect()]


def try_open_index(spark: SparkSession, path: str, id_col: str) -> SearchIndex | None:
    """The complete index stored at ``path``, or None when there is none."""
    return open_index(spark, path, id_col) if path_exists(spark, f"{path}/fields/segment=1/_SUCCESS") else None


def open_index(spark: SparkSession, path: str, id_col: str) -> SearchIndex:
    """The index under ``path`` with the statistics of all its complete segments; ``postings`` tell their segment."""
    segments = _segments(spark, path)
    postings, docs, fields, terms = (spark.read.parquet(f"{path}/{name}").filter(F.col("segment").isin(segments))
                                     for name in ("postings", "docs", "fields", "terms"))
    fields = fields.groupBy("field").agg(F.sum("n_docs").alias("n_docs"), (F.sum("total_length") / F.sum("n_docs")).alias("avgdl"))
    return SearchIndex(postings, docs, fields, terms.groupBy("field", "term").agg(F.sum("df").alias("df")), id_col)


def query_terms(spark: SparkSession, text: str) -> list[str]:
    """The query text's tokens in order, with the same tokenizer as the index."""
    if not text:
        return []
    return spark.range(1).select(tokens(F.lit(text)).alias("t")).first()["t"] or []


def _idf(n: Column, df: Column) -> Column:
    return F.log(1 + (n - df + 0.5) / (df + 0.5))


def _bm25(idf: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def _term_stats(index: SearchIndex, field: str, terms: Sequence[str]) -> DataFrame:
    t = index.terms.filter((F.col("field") == field) & F.col("term").isin(list(terms)))
    f = index.fields.filter(F.col("field") == field)
    return F.broadcast(t.join(F.broadcast(f), "field").select(
        "term", _idf(F.col("n_docs"), F.col("df")).alias("idf"), "avgdl"))


def match_terms(index: SearchIndex, field: str, terms: Sequence[str], min_match: int = 1) -> DataFrame:
    """Documents holding at least ``min_match`` distinct query terms in ``field``: (id, score, matched).

    The score sums BM25 over the distinct query terms held; word order does not matter.
    """
    distinct = sorted(set(terms))
    spark = index.postings.sparkSession
    if not distinct:
        return spark.createDataFrame([], f"{index.id_col} bigint, score double, matched int")
    p = index.postings.filter((F.col("field") == field) & F.col("term").isin(distinct))
    scored = p.join(_term_stats(index, field, distinct), "term").withColumn(
        "_s", _bm25(F.col("idf"), F.col("tf"), F.col("field_length"), F.col("avgdl")))
    out = scored.groupBy(index.id_col).agg(F.sum("_s").alias("score"), F.count(F.lit(1)).cast("int").alias("matched"))
    return out.filter(F.col("matched") >= min_match)


def match_phrase(index: SearchIndex, field: str, terms: Sequence[str]) -> DataFrame:
    """Documents where the terms occur adjacent and in order: (id, phrase_count, score).

    The phrase count is the ``tf``; its idf is the sum of the query terms' idf. Only documents
    holding every distinct term have their positions expanded.
    """
    spark = index.postings.sparkSession
    id_col = index.id_col
    if not terms:
        return spark.createDataFrame([], f"{id_col} bigint, phrase_count int, score double")
    distinct = sorted(set(terms))
    p = index.postings.filter((F.col("field") == field) & F.col("term").isin(distinct))
    holders = (p.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == len(distinct))
                .select(id_col))
    query = spark.createDataFrame(list(enumerate(terms)), "_i int, term string")
    candidates = p.join(holders, id_col, "left_semi").join(F.broadcast(query), "term")
    starts = candidates.select(id_col, "field_length", "_i", F.explode("positions").alias("_pos")).withColumn(
        "_start", F.col("_pos") - F.col("_i"))
    occurrences = (starts.groupBy(id_col, "field_length", "_start").agg(F.count_distinct("_i").alias("_k"))
                         .filter(F.col("_k") == len(terms)))
    tf = occurrences.groupBy(id_col, "field_length").agg(F.count(F.lit(1)).cast("int").alias("phrase_count"))
    stats = _term_stats(index, field, distinct)
    idf_by_term = {r["term"]: (r["idf"], r["avgdl"]) for r in stats.collect()}
    if len(idf_by_term) < len(distinct):
        return spark.createDataFrame([], f"{id_col} bigint, phrase_count int, score double")
    idf = sum(idf_by_term[t][0] for t in terms)
    avgdl = next(iter(idf_by_term.values()))[1]
    score = _bm25(F.lit(idf), F.col("phrase_count"), F.col("field_length"), F.lit(avgdl))
    return tf.select(id_col, "phrase_count", score.alias("score"))


def rank_hits(hits: DataFrame, id_col: str, score: str = "score", digits: int = 6) -> DataFrame:
    """Rounds scores and numbers the hits by score descending, then id ascending (1-based ``rank``)."""
    rounded = hits.withColumn(score, F.round(F.col(score), digits))
    ranked = dense_row_ids(rounded, [F.col(score).desc(), F.col(id_col).asc()], id_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def best_field(scores: Sequence[tuple[str, float, DataFrame]], id_col: str, digits: int = 6) -> DataFrame:
    """Per document, the greatest boosted field score; earlier fields win ties. ``scores`` holds
    (field name, boost, DataFrame of id and score) in priority order."""
    parts = None
    for priority, (name, boost, df) in enumerate(scores):
        part = df.select(id_col, F.round(F.col("score") * boost, digits).alias("score"),
                         F.lit(priority).alias("_prio"), F.lit(name).alias("best_field"))
        parts = part if parts is None else parts.unionByName(part)
    best = parts.groupBy(id_col).agg(F.min(F.struct((-F.col("score")).alias("_neg"), F.col("_prio"),
                                                    F.col("best_field"))).alias("_b"))
    return best.select(id_col, (-F.col("_b._neg")).alias("score"), F.col("_b.best_field").alias("best_field"))


def significant_terms(index: SearchIndex, field: str, docs: DataFrame, foreground: Column, size: int,
                      min_docs: int = 3) -> DataFrame:
    """Terms unusually common in the foreground documents: score ``(f - g) * f / g`` with ``f > g``.

    One grouping counts foreground and background documents per term together.
    """
    id_col = index.id_col
    flagged = docs.select(id_col, F.coalesce(foreground, F.lit(False)).alias("_fg"))
    sizes = flagged.agg(F.count(F.lit(1)).alias("bg_n"), F.count_if("_fg").alias("fg_n")).first()
    bg_n, fg_n = sizes["bg_n"], sizes["fg_n"]
    if not fg_n or not bg_n:
        return docs.sparkSession.createDataFrame([], "term string, fg_docs bigint, bg_docs bigint, score double")
    p = index.postings.filter(F.col("field") == field).select("term", id_col).join(flagged, id_col)
    counts = p.groupBy("term").agg(F.count_if("_fg").alias("fg_docs"), F.count(F.lit(1)).alias("bg_docs"))
    f, g = F.col("fg_docs") / F.lit(fg_n), F.col("bg_docs") / F.lit(bg_n)
    scored = counts.withColumn("score", (f - g) * f / g).filter((f > g) & (F.col("fg_docs") >= min_docs))
    return scored.orderBy(F.col("score").desc(), F.col("term").asc()).limit(size)
