"""Compresses vectors into short codes: every part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted by rounds of nearest-entry assignment and averaging. Most parts keep their entry from one round
to the next, and a bound proves it without comparing all entries: when a part is compared with the whole codebook,
the distance to the second nearest entry is kept, stamped with the round. Later, no other entry can be closer than
that distance less the furthest way any other entry has moved since that round. The earlier codebooks are kept, so
that way is the straight line from then to now, which is never longer than the sum of the single steps. Only where
the bound does not settle it is the part compared with all entries again.

Every round reads the vectors with their codes and bounds from one stored table and writes the next one. Only sums
per entry and the codebooks, whose size is fixed, reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.session import read_table

#: Scaled components are held within this, so that squared distances and sums are exact in 64 bits.
LARGEST = 1 << 26
#: Parts compared with a codebook at once.
ROWS = 4096


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all ``parts`` to all ``entries``, as exact integers."""
    total = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for x, c in zip(parts.T, entries.T):
        total += (x[:, None] - c[None, :]) ** 2
    return total


def _furthest_other(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Per entry, how far the furthest of the *other* entries lies from where it was."""
    moved = np.sqrt(((now - then) ** 2).sum(axis=1).astype(np.float64))
    return np.where(np.eye(len(moved), dtype=bool), 0.0, moved).max(axis=1)


def assign(parts: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray,
           stamps: np.ndarray) -> tuple[np.ndarray, int]:
    """Moves ``codes``, ``bounds`` and ``stamps`` of one part position to the newest codebook of ``history``.

    Returns the squared distances to the assigned entries and the number of parts compared with all entries. Ties go
    to the lower entry.
    """
    now = history[-1]
    error = ((parts - now[codes]) ** 2).sum(axis=1)
    ways = np.stack([_furthest_other(then, now) for then in history])
    settled = np.sqrt(error.astype(np.float64)) * (1 + 1e-9) + 1e-6 < bounds - ways[stamps, codes]
    open_rows = np.flatnonzero(~settled)
    for first in range(0, len(open_rows), ROWS):
        rows = open_rows[first:first + ROWS]
        distance = _distances(parts[rows], now)
        nearest = distance.argmin(axis=1)
        at = np.arange(len(rows))
        codes[rows], error[rows] = nearest, distance[at, nearest]
        distance[at, nearest] = np.iinfo(np.int64).max
        bounds[rows] = np.sqrt(distance.min(axis=1).astype(np.float64)) if len(now) > 1 else np.inf
    stamps[open_rows] = len(history) - 1
    return error, len(open_rows)


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1).astype(np.int64)


def _assign_batches(history: list[np.ndarray]):
    """``history`` holds codebooks of the shape (part positions, entries, components of a part)."""
    n_parts, _, width = history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch["vector"], np.int64).reshape(-1, n_parts, width)
            codes, stamps, bounds = _bytes(batch["codes"]), _bytes(batch["stamps"]), _matrix(batch["bounds"], np.float64)
            error = np.zeros(len(parts), dtype=np.int64)
            for p in range(n_parts):
                error += assign(parts[:, p], [book[p] for book in history], codes[:, p], bounds[:, p], stamps[:, p])[0]
            new = {"codes": pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                   "stamps": pa.array([row.tobytes() for row in stamps.astype(np.uint8)], pa.binary()),
                   "bounds": pa.array(list(bounds), pa.list_(pa.float64())), "error": pa.array(error)}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new[name] if name in new else batch[name] for name in names], names=names)
    return run


def _entry_sums(n_parts: int, width: int, n_entries: int):
    """Per task: count and component sums of the parts assigned to each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch["vector"], np.int64).reshape(-1, n_parts, width)
            codes = _bytes(batch["codes"])
            for p in range(n_parts):
                totals[p, :, 0] += np.bincount(codes[:, p], minlength=n_entries)
                for k in range(width):      # exact: a batch's sums stay below 2 ** 53
                    totals[p, :, k + 1] += np.bincount(codes[:, p], parts[:, p, k], n_entries).astype(np.int64)
        at, entry = np.nonzero(totals[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(entry, pa.int32()),
                                          pa.array(list(totals[at, entry]), pa.list_(pa.int64()))], names=["part", "entry", "sums"])
    return run


def _next_codebook(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """Entries become the rounded-down means of their parts; entries without parts stay."""
    n_parts, n_entries, width = book.shape
    sums = state.select("vector", "codes").mapInArrow(_entry_sums(n_parts, width, n_entries), "part int, entry int, sums array<bigint>")
    totals = sums.groupBy("part", "entry").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width + 1)])
    book = book.copy()
    for part, entry, count, *sums_of_parts in totals.collect():     # n_parts x n_entries rows at most
        book[part, entry] = np.array(sums_of_parts) // count
    return book


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows of ``vectors`` whose embedding is whole, with ``vector``: ``floor(scale * x)`` of each component."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * scale))))).cast("int"))
    return vectors.filter(F.size("embedding") > 0).filter(finite).withColumn("vector", whole)


def compress_vectors(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, codes, error)`` per vector, and the codebooks (part position, entry, component).

    Components of ``vectors(vec_id, embedding, label)`` become ``floor(scale * x)``. Each vector is cut into
    ``n_parts`` equal parts; ``codes`` holds one byte per part, the number of its entry, and ``error`` the summed
    squared distance to the entries. The codebooks start as the parts of the ``n_entries`` smallest ids (equal ids:
    the smaller vector first, null ids last) and take ``rounds`` rounds.

    Vectors that are null or empty or hold a null, NaN or infinite component take no part. Neither do vectors of
    another length than the first usable one, whose length must be a multiple of ``n_parts``. Repeated rows count as
    often as they occur. Components are held within 2 ** 26 after scaling. ``label`` may be absent; other columns
    are ignored. Without any usable vector, the result and the codebooks are empty.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("codes of one byte need 1 to 256 entries")
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    clean = (scaled_vectors(vectors.select("vec_id", label.alias("label"), "embedding"), scale)
             .filter(F.size("vector") % n_parts == 0).select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "vector"))
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    first = clean.orderBy(*order).limit(1).collect()
    width = len(first[0].vector) // n_parts if first else 1
    clean = clean.filter(F.size("vector") == width * n_parts)
    seeds = np.array([r.vector for r in clean.orderBy(*order).limit(n_entries).collect()], dtype=np.int64)
    book = seeds.reshape(-1, n_parts, width).transpose(1, 0, 2)
    nothing = F.lit(bytes(n_parts))
    state = clean.select("*", nothing.alias("codes"), F.array_repeat(F.lit(-1.0), n_parts).alias("bounds"), nothing.alias("stamps"),
                         F.lit(0).cast("bigint").alias("error"))
    if not len(seeds):
        return state.select("vec_id", "label", "codes", "error"), book
    history = [book]
    for turn in range(rounds + 1):
        state = stored(state.mapInArrow(_assign_batches(history), state.schema), "vector-codes")
        if turn < rounds:
            history.append(_next_codebook(state, history[-1]))
    return state.select("vec_id", "label", "codes", "error"), history[-1]


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` (16 parts, 64 entries, 2 rounds), with each vector's error and its label's error.

    ``label_error`` sums the error over equal labels (nulls are one label); ``codebooks_sha256`` is a digest of the
    codebooks' integers by part, entry and component, joined by commas.
    """
    codes, books = compress_vectors(read_table(spark, base_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(per_label, F.col("label").eqNullSafe(F.col("_label")))
                 .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
