"""Mixes document sources to target weights by dependent rounding of copy counts.

A source's target over its size is the number of copies each of its documents should get on average. The whole
part is given to all of them; the fraction is settled pair by pair: words move from one document to another, in
either direction at random, until one of the two has a whole number of copies. The source's total stays exact
throughout. Documents are settled in blocks of bounded size; each leaves at most one unsettled document, and
these are settled together in turn, until one per source remains and is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.operators.windows import dense_row_ids

#: Documents settled in one sequence.
BLOCK_DOCS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, size)``.

    Sources in the order of their names (by code point, null last) get the ``weights`` in turn. Together they
    should hold ``share`` of all words. A source stops at ``most_copies`` times its size; what it cannot take goes
    to the others by their weights.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_row_ids(totals, [F.col("source").asc_nulls_last()], "_rank", start=0)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("_weight", weight), "source-sizes")
    limit = F.col("source_size") * most_copies
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0     # words per unit of weight; it only rises, as full sources leave their excess to the others
    while True:
        full = F.col("_weight") * level >= limit
        taken, weight_left = ranked.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
                                        F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0))).first()
        after = (words * share - taken) / weight_left if weight_left else level
        if after <= level:
            break
        level = after
    return ranked.select("source", "source_size", F.least(F.col("_weight") * level, limit.cast("double")).alias("target"))


def _chance(*parts: object) -> float:
    """A number in [0, 1) that depends on nothing but ``parts``."""
    return int.from_bytes(blake2b(repr(parts).encode(), digest_size=7).digest(), "big") / (1 << 56)


def _close(rows: list[dict], open_row: dict) -> None:
    """Settles a source's last open document, then exchanges single copies until its rest can't get smaller that way.

    ``rows`` are the other documents of the block. Larger ones are tried first, and each copy that is added or taken
    back brings the source nearer to its target.
    """
    open_row["raised"] = open_row["part"] >= 0.5
    rest = (open_row["part"] - open_row["raised"]) * open_row["size"]      # words the source still lacks
    open_row["copies"] += int(open_row["raised"])
    open_row["part"] = 0.0
    rows, before = sorted(rows, key=lambda r: (-r["size"], r["doc_id"] is None, r["doc_id"])), None
    while rest != before:
        before = rest
        for row in rows:
            if row["raised"] == (rest < 0) and row["size"] < 2 * abs(rest):
                step = -1 if row["raised"] else 1
                row["raised"] = not row["raised"]
                row["copies"] += step
                rest -= step * row["size"]


def _settle(last: bool):
    """Settles the fractions of rows sorted by block; the open document of a block stays open unless ``last``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, schema = None, None, None
        out: list[dict] = []

        def ended() -> pa.RecordBatch:
            if last:
                _close(out, held)
            return pa.RecordBatch.from_pylist([*out, held], schema)

        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                key = (row["source"], row["block"])
                if held is not None and key != block:
                    yield ended()
                    held, out = None, []
                block = key
                if held is None:
                    held = row
                    continue
                a, b = held, row
                more = min((1 - a["part"]) * a["size"], b["part"] * b["size"])     # words that can move from b to a
                less = min(a["part"] * a["size"], (1 - b["part"]) * b["size"])
                moved = more if _chance(a["doc_id"], b["doc_id"], a["size"], b["size"]) * (more + less) < less else -less
                a_whole = moved == (1 - a["part"]) * a["size"] or -moved == a["part"] * a["size"]
                a["part"] += moved / a["size"]
                b["part"] -= moved / b["size"]
                done, held = (a, b) if a_whole else (b, a)
                done["raised"] = round(done["part"]) == 1
                done["copies"] += int(done["raised"])
                done["part"] = 0.0
                out.append(done)
        if held is not None:
            yield ended()
    return run


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` per row of ``docs(doc_id, text, source)``.

    ``copies`` says how often the mix takes the document, ``taken`` how many words that makes, ``target`` how many
    words its source should give (see ``source_targets``). Reruns over the same rows agree. Documents without words
    get no copies. Repeated rows are documents of their own. An empty table gives an empty mix; other columns are
    ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, share, most_copies), "source-targets")
    per_doc = F.col("target") / F.greatest("source_size", F.lit(1))
    t = targets.withColumnRenamed("source", "_source")
    rows = (sizes.join(t, sizes.source.eqNullSafe(t._source)).drop("_source")
                 .withColumn("copies", F.when(F.col("size") > 0, F.floor(per_doc)).otherwise(0).cast("bigint"))
                 .withColumn("part", F.when(F.col("size") > 0, per_doc - F.floor(per_doc)).otherwise(0.0)))
    rows = stored(rows, "copies")
    settled, unsettled = [rows.filter("part = 0")], rows.filter("part > 0")
    last = False
    while not last:
        counts = stored(unsettled.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("blocks")), "blocks")
        last = (counts.agg(F.max("blocks")).first()[0] or 1) == 1
        c = counts.withColumnRenamed("source", "_source")
        blocks = (unsettled.join(c, unsettled.source.eqNullSafe(c._source))
                           .withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks"))).drop("_source", "blocks"))
        ordered = blocks.repartition("source", "block").sortWithinPartitions("source", "block", F.desc("size"), "doc_id")
        done = stored(ordered.mapInArrow(_settle(last), ordered.schema).drop("block"), "copies")
        settled.append(done.filter("part = 0"))
        unsettled = done.filter("part > 0")
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark, base_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed by source: weights 5, 2 and 1 in turn, one and a half times its words."""
    from tessera.session import read_table

    return mix_sources(read_table(spark, base_dir, "documents"))
