"""Exact search for the vectors with the largest inner products, by buckets of similar length.

Vectors of similar length share a bucket. A query's ``k`` best scores so far, divided by the lengths, turn into
a cosine that a bucket's vector must reach. Where it is above one, the whole bucket is skipped. Where it is
high, one coordinate of the direction already rules most vectors out; where it is low, only the length does. The
inner products of what remains are computed exactly.

Queries and buckets are split into blocks, and each task compares one block of either. A first round against
every query's nearest long vectors gives the scores to beat; the second one visits only the buckets that can
beat them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Vectors and queries compared in one task.
BLOCK = 4096
#: Buckets per doubling of the length.
BUCKETS_PER_DOUBLING = 8
#: From this cosine on, a coordinate is checked before the products.
COORDINATE_COSINE = 0.5


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best_products(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query, vector, score)``: per query the ``k`` best of a bucket's vectors that score ``floor`` or more.

    Ties go to the smaller id. A vector with the query's own id does not count. All numbers are integers.
    """
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    direction = vectors / np.maximum(length, 1e-300)[:, None]
    found = []
    for q, own, least in zip(queries, query_ids, floor):
        size = float(np.sqrt((q.astype(np.float64) ** 2).sum()))
        rows = np.arange(len(ids))
        if np.isfinite(least) and least > 0:
            if size * length[0] * (1 + 1e-9) < least:
                continue
            rows = rows[:np.searchsorted(-length, -least / size * (1 - 1e-9), side="right")]
            cosine = least / (size * length[0]) * (1 - 1e-9)
            if cosine >= COORDINATE_COSINE and len(rows):
                main = int(np.argmax(np.abs(q)))
                along = q[main] / size
                reach = np.sqrt(max(0.0, (1 - along ** 2) * (1 - min(cosine, 1.0) ** 2))) + 1e-9
                if along * np.sign(along) <= cosine:      # beyond that, the upper bound is one
                    rows = rows[np.abs(direction[rows, main] - along * cosine) <= reach]
                else:
                    rows = rows[direction[rows, main] * np.sign(along) >= abs(along) * cosine - reach]
        rows = rows[ids[rows] != own]
        score = vectors[rows] @ q
        enough = score >= least
        rows, score = rows[enough], score[enough]
        if len(rows) > k:
            kth = np.partition(score, len(score) - k)[len(score) - k]
            rows, score = rows[score >= kth], score[score >= kth]
        best = np.lexsort((ids[rows], -score))[:k]
        found += zip([own] * len(best), ids[rows[best]].tolist(), score[best].tolist())
    return found


def _compare(k: int):
    def run(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            floor = queries["floor"].to_numpy()
            found = best_products(_matrix(queries["vector"]), queries["vec_id"].to_numpy(), floor,
                                  _matrix(vectors["vector"]), vectors["vec_id"].to_numpy(), k)
        q, v, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.int64())})
    return run


def _top(scores: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest integer inner products, rank 1 the best.

    Components are turned into ``floor(scale * x)`` first. Rows of ``vectors(vec_id, embedding)`` that satisfy
    ``is_query`` are compared with all others; ties go to the smaller ``vec_id``. Fewer than ``k`` candidates are
    all returned. Vectors that are null, empty or without an id, or hold a null, NaN or infinite component, take no
    part; vectors of different dimension are not compared. Rows with one ``vec_id`` are one vector: copies count
    once, and of different ones the smallest stays. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    clean = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).filter(usable)
                    .select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"), is_query.alias("is_query"))
                    .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.first("is_query").alias("is_query")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    clean = stored(clean.withColumn("length", length).withColumn(
        "bucket", F.floor(F.log2(F.greatest("length", F.lit(1e-3))) * BUCKETS_PER_DOUBLING)), "vectors")
    clean = clean.withColumn("dim", F.size("vector"))

    sizes = clean.groupBy("dim", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"), F.max("length").alias("longest"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    blocks = sizes.select("dim", "bucket", "longest", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("block"))
    blocks = stored(blocks, "buckets")
    groups = max(1, -(-clean.filter("is_query").count() // BLOCK))
    queries = (clean.filter("is_query").select("dim", "vec_id", "vector", "length", F.lit(float("-inf")).alias("floor"),
                                                F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part")))
    candidates = (clean.join(sizes.drop("longest"), ["dim", "bucket"]).withColumn("block", block)
                       .select("dim", "bucket", "block", "vec_id", "vector"))

    def compare(visits: DataFrame) -> DataFrame:
        """``visits`` holds a row per query and block to compare it with."""
        keys = ["dim", "bucket", "block", "part"]
        copies = candidates.join(visits.select(*keys).distinct(), ["dim", "bucket", "block"])
        copies, visits = (df.select(*keys, "vec_id", "vector", *more).toDF(*keys, "vec_id", "vector", *more)
                          for df, more in ((copies, []), (visits, ["floor"])))
        pairs = copies.groupBy(*keys).cogroup(visits.groupBy(*keys))
        return pairs.applyInArrow(_compare(k), "query_id bigint, vec_id bigint, score bigint")

    # First round: the longest block that is full enough to fill a query's list.
    filled = candidates.groupBy("dim", "bucket", "block").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k)
    first = filled.groupBy("dim").agg(F.max(F.struct("bucket", "block")).alias("b")).select("dim", "b.*")
    seen = stored(compare(queries.join(first, "dim")), "scores")
    floors = seen.groupBy("query_id").agg(F.min("score").alias("_floor"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    raised = (queries.join(floors, queries.vec_id == floors.query_id, "left")
                     .withColumn("floor", F.coalesce(F.col("_floor").cast("double"), "floor")).drop("query_id", "_floor", "n"))
    visits = (raised.join(blocks, "dim").join(first.withColumn("_seen", F.lit(True)), ["dim", "bucket", "block"], "left")
                    .filter("_seen is null").drop("_seen")
                    .filter(F.col("longest") * F.col("length") * (1 + 1e-9) >= F.col("floor")))
    found = compare(visits).union(seen)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, base_dir: str) -> DataFrame:
    """The ten largest inner products within ``embeddings`` for every vector whose id is divisible by 100."""
    from tessera.session import read_table

    return top_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
