"""Removes runs of lines that repeat across a corpus, by a suffix array over line ids.

Every line that is not blank gets an id; a document is a sequence of ids. The suffix array is built by prefix
doubling: lines are ranked first, then pairs of neighbouring ranks give the rank of 2, 4, 8, ... lines from each
position on. Positions whose next ``n`` lines are equal are an interval of that array (their longest common
prefix is ``n`` lines or more), and two overlapping ranks identify it. The first occurrence in such an interval
stays, and the lines of later ones are deleted.

Only runs of ``min_words`` words or more count. Looking at the shortest such run that starts at a line, and at the
shortest that ends there, covers every longer repeated run completely, so no run has a length limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import split_by_ids, stored, unused
from tessera.operators.windows import dense_row_ids

#: Stands for a missing document id, so that it comes first and equals itself.
NO_ID = -(1 << 63)

_DOC = ["doc_id", "text_id"]
_ISLAND = [*_DOC, "island"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: its number among these (``seq``), its place (``pos``), id and words."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("pos"), F.btrim(line, F.lit(" \t\r")).alias("line")))
    lines = docs.select(*_DOC, F.posexplode(F.filter(numbered, lambda s: s["line"] != "")).alias("seq", "s"))
    return lines.select(*_DOC, "seq", "s.pos", F.xxhash64("s.line").alias("line_id"),
                        F.greatest(F.regexp_count("s.line", F.lit(r"\S+")), F.lit(1)).alias("words"))


def _repeated_stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Stretches of neighbouring lines that all occur more than once, where they have enough words together."""
    # Stored tables let adaptive execution split the joins where one line or run has a large share of the rows.
    often = stored(lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "frequent-lines")
    in_doc = Window.partitionBy(*_DOC).orderBy("seq")
    # Repeated rows of one document are the same lines, not copies of them.
    repeated = lines.join(often, "line_id").repartition(*_DOC).dropDuplicates([*_DOC, "seq"])
    islands = repeated.withColumn("island", F.col("seq") - F.row_number().over(in_doc))
    return (islands.withColumn("total", F.sum("words").over(Window.partitionBy(*_ISLAND)))
                   .filter(F.col("total") >= min_words)
                   .withColumn("upto", F.sum("words").over(Window.partitionBy(*_ISLAND).orderBy("seq")))
                   .withColumn("before", F.col("upto") - F.col("words")))


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``(start, stop)`` line numbers of the shortest runs with enough words from each line on, and up to it."""
    island = Window.partitionBy(*_ISLAND)
    onward = island.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)
    back = island.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)
    found = (lines.withColumn("next", F.min("seq").over(onward)).withColumn("prior", F.max("seq").over(back))
                  .withColumn("first", F.min("seq").over(island)).withColumn("last", F.max("seq").over(island)))
    from_here = found.filter(F.col("total") - F.col("before") >= min_words).select(
        *_ISLAND, F.col("seq").alias("start"), F.coalesce(F.col("next") - 1, "last").alias("stop"))
    to_here = found.filter(F.col("upto") >= min_words).select(
        *_ISLAND, F.coalesce(F.col("prior") + 1, "first").alias("start"), F.col("seq").alias("stop"))
    return from_here.union(to_here).distinct()


def _ranks(lines: DataFrame, levels: int) -> DataFrame:
    """``rank_k``: order of the ``2 ** k`` lines from each position on, among all such runs (null past the stretch)."""
    in_island = Window.partitionBy(*_ISLAND).orderBy("seq")
    ranked = lines.withColumn("rank_0", F.col("line_id"))
    for k in range(levels):
        ranked = ranked.withColumn("_next", F.lead(f"rank_{k}", 1 << k).over(in_island))
        pairs = ranked.filter("_next is not null").select(f"rank_{k}", "_next").distinct()
        numbers = stored(dense_row_ids(pairs, [F.col(f"rank_{k}"), F.col("_next")], f"rank_{k + 1}"), "line-ranks")
        ranked = stored(ranked.join(numbers, [f"rank_{k}", "_next"], "left").drop("_next"), "line-ranks")
    return ranked


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, text_id, runs)``: the line ranges to delete from each document that repeats earlier text.

    ``docs`` has ``doc_id``, ``text_id`` and ``text``. ``runs`` is an array of ``(first, last)`` line numbers from 0.
    """
    lines = stored(_repeated_stretches(_lines(docs), min_words), "repeated-lines")
    blocks = stored(_shortest_runs(lines, min_words), "line-runs").withColumn("length", F.col("stop") - F.col("start") + 1)
    longest = blocks.agg(F.max("length")).first()[0] or 1
    levels = int(longest).bit_length() - 1
    ranked = _ranks(lines, levels)

    ranks = F.array(*(f"rank_{k}" for k in range(levels + 1)))
    places = ranked.select(*_ISLAND, "seq", "pos", ranks.alias("ranks"))
    level = F.floor(F.log2("length")).cast("int")
    heads = places.select(*_ISLAND, F.col("seq").alias("start"), F.col("pos").alias("first"), F.col("ranks").alias("_head"))
    tails = places.select(*_ISLAND, F.col("seq").alias("_tail_at"), F.col("ranks").alias("_tail"))
    ends = places.select(*_ISLAND, F.col("seq").alias("stop"), F.col("pos").alias("last"))
    named = (blocks.withColumn("_tail_at", (F.col("stop") + 1 - F.pow(F.lit(2), level)).cast("int"))
                   .join(heads, [*_ISLAND, "start"]).join(tails, [*_ISLAND, "_tail_at"]).join(ends, [*_ISLAND, "stop"])
                   .select(*_DOC, "first", "last", "length", F.get("_head", level).alias("head"), F.get("_tail", level).alias("tail")))
    named = stored(named, "line-runs")
    interval = ["length", "head", "tail"]
    here = F.struct(*_DOC, "first", "last")
    earliest = stored(named.groupBy(*interval).agg(F.min(here).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"),
                      "first-runs")
    same_doc = (F.col("kept.doc_id") == F.col("doc_id")) & (F.col("kept.text_id") == F.col("text_id"))
    later = (named.join(earliest, interval).filter(here != F.col("kept"))
                  .withColumn("first", F.when(same_doc, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")))
                  .filter("first <= last").select(*_DOC, "first", "last").distinct())
    return _merged(later)


def _merged(runs: DataFrame) -> DataFrame:
    """Overlapping and touching line ranges of a document joined into one."""
    order = Window.partitionBy(*_DOC).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = runs.withColumn("_new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    return (new.withColumn("_run", F.sum("_new").over(order)).groupBy(*_DOC, "_run")
               .agg(F.min("first").alias("first"), F.max("last").alias("last"))
               .groupBy(*_DOC).agg(F.collect_list(F.struct("first", "last")).alias("runs")))


def _without(text: Column, runs: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.exists(runs, lambda r: (i >= r["first"]) & (i <= r["last"])))
    return F.when(runs.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, count_as: str = "removed_lines") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and their number in ``count_as``.

    A run is deleted when the same lines (apart from white space at their ends) occur earlier, in the order of
    ``doc_id``, and have ``min_words`` words or more together. The first occurrence stays whole unless it repeats
    other text itself, so every distinct line survives somewhere. Blank lines neither start nor break a run.
    Null and empty texts stay as they are. Rows that are equal in ``doc_id`` and ``text`` count as one document and
    get the same result; a null ``doc_id`` comes first. All other columns stay, but for one called ``count_as``.
    """
    doc, text, found = (unused(docs, name) for name in ("_doc", "_text", "_runs"))
    keyed = docs.withColumns({doc: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)), text: F.xxhash64("text")})
    runs = stored(repeated_runs(keyed.select(F.col(doc).alias("doc_id"), F.col(text).alias("text_id"), "text"), min_words), "repeated-runs")
    # Documents that keep all their lines are not shuffled.
    maybe, whole = split_by_ids(keyed, doc, runs.select("doc_id"))
    joined = maybe.join(runs.toDF(doc, text, found), [doc, text], "left")
    removed = F.aggregate(found, F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != count_as.lower()]
    cut = joined.withColumn("text", _without(F.col("text"), F.col(found))).select(*kept, F.coalesce(removed, F.lit(0)).alias(count_as))
    return whole.select(*kept, F.lit(0).cast("bigint").alias(count_as)).union(cut)


def corpus_without_repeated_lines(spark, base_dir: str) -> DataFrame:
    """Every document of ``documents`` with its text after line deduplication, and how many lines it lost."""
    from tessera.session import read_table

    return remove_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
