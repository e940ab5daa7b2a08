"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

Every document is the set of its distinct ``k``-word shingles in one global order: rare shingles
first, then frequent ones. Two sets of similarity ``t`` or more must share ``c`` shingles within the first
``n - ceil(t * n) + c`` of each, so only documents whose *prefixes* share that many are compared; ``c`` is a
twentieth of the smaller set, which few documents reach that merely quote the same passage.

The comparison walks a prefix tree. The sets to compare with one document are laid out as the paths of
a tree; sets with a common path share the overlap counted along it, and a subtree is left as soon as the
overlap so far plus the shingles that remain cannot reach the threshold.

Groups of copies are joined without listing their pairs. First each prefix shingle's smallest document is
paired with the others that hold it. Only where these links leave a shingle's documents in several
components are the documents outside the largest one paired with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import keep_ids, split_by_ids, stored, without_ids
from tessera.llm.wordarrays import mix, shingles, slices

#: Frequent shingles known to every task: those that make up more than this share of all shingles.
FREQUENT_SHARE = 1 / (1 << 22)
#: Shingles counted at once before rare ones are put aside.
COUNTED_AT_ONCE = 1 << 22
#: Tasks that the documents of one frequent shingle are dealt to at first.
DEALT_TO = 1024
#: Documents compared with one other document in one task.
BLOCK = 256

#: A shingle whose documents would make more pairs than this is compared in blocks.
PAIRS_PER_SHINGLE = 4096

#: Similar documents share more than one in so many of their shingles within the prefixes.
SHARED_PART = 20

_GROUP = ["hub", "probe_part", "part"]
_SET_SCHEMA = "doc_id bigint, n bigint, s1 bigint, s2 bigint, shingle bigint, seen bigint"


def _signatures(text: np.ndarray, value: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set size and two order-free 64-bit sums per text: equal for equal sets."""
    n = np.bincount(text, minlength=n_texts)
    s1, s2 = np.zeros(n_texts, dtype=np.uint64), np.zeros(n_texts, dtype=np.uint64)
    if len(text):
        has = np.flatnonzero(n)
        at = np.searchsorted(text, has)
        s1[has] = np.add.reduceat(mix(value), at)
        s2[has] = np.add.reduceat(mix(value ^ np.uint64(0x5851F42D4C957F2D)), at)
    return n, s1, s2


def _describe(k: int):
    """Per document its set's size and signature; besides, shingles seen often within a part of the data."""
    def frequent(parts: list[np.ndarray]) -> pa.RecordBatch:
        value, seen = np.unique(np.concatenate(parts), return_counts=True)
        often = seen >= max(2, int(FREQUENT_SHARE * seen.sum()))
        value, seen = value[often].view(np.int64), seen[often]
        none = pa.nulls(len(value), pa.int64())
        return pa.record_batch([none, none, none, none, pa.array(value), pa.array(seen)],
                               names=["doc_id", "n", "s1", "s2", "shingle", "seen"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for words in slices(batch["text"]):
                text, value = shingles(words, k)
                n, s1, s2 = _signatures(text, value, words.n_texts)
                none = pa.nulls(words.n_texts, pa.int64())
                yield pa.record_batch([batch["doc_id"].slice(words.first, words.n_texts), pa.array(n.astype(np.int64)),
                                       pa.array(s1.view(np.int64)), pa.array(s2.view(np.int64)), none, none],
                                      names=["doc_id", "n", "s1", "s2", "shingle", "seen"])
                parts.append(value)
                held += len(value)
                if held >= COUNTED_AT_ONCE:
                    yield frequent(parts)
                    parts, held = [], 0
        if held:
            yield frequent(parts)
    return run


def _prefixes(k: int, percent: int, frequent):
    """``(shingle, doc_id, n, often)`` of every document's prefix, with its set's size and whether the shingle is a frequent one.

    Equal sets in a task are listed once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        listed: set[int] = set()
        for batch in batches:
            for words in slices(batch["text"]):
                text, value = shingles(words, k)
                n, s1, _ = _signatures(text, value, words.n_texts)
                new = np.zeros(words.n_texts, dtype=bool)
                for i in np.flatnonzero(n):
                    if (s := int(s1[i])) not in listed:
                        listed.add(s)
                        new[i] = True
                text, value = text[new[text]], value[new[text]]
                if not len(text):
                    continue
                seen = np.zeros(len(value), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, value), len(known) - 1)
                    seen = np.where(known[at] == value, times[at], 0)
                    order = np.lexsort((value, seen, text))
                    text, value, seen = text[order], value[order], seen[order]
                rank = np.arange(len(text)) - np.searchsorted(text, text)
                least = (percent * n + 99) // 100       # overlap with any similar set
                first = rank < (n - least + n // SHARED_PART + 1)[text]
                text, value, seen = text[first], value[first], seen[first]
                ids = batch["doc_id"].slice(words.first, words.n_texts).take(pa.array(text))
                yield pa.record_batch([pa.array(value.view(np.int64)), ids, pa.array(n[text].astype(np.int32)), pa.array(seen > 0)],
                                      names=["shingle", "doc_id", "n", "often"])
    return run


class PrefixTree:
    """Ordered sets as the paths of a tree, held as sorted arrays with the length each shares with the one before."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.shared = [0]
        for one, two in zip(self.sets, self.sets[1:]):
            m = min(len(one), len(two))
            differ = np.flatnonzero(one[:m] != two[:m])
            self.shared.append(int(differ[0]) if len(differ) else m)

    def similar(self, probe: np.ndarray, percent: int, step: int = 128) -> Iterator[int]:
        """Positions of the sets whose Jaccard similarity with ``probe`` is ``percent`` or more."""
        overlap = np.zeros(max(map(len, self.sets), default=0) + 1, dtype=np.int64)  # along the current path
        counted = 0
        for i, (path, shared) in enumerate(zip(self.sets, self.shared)):
            counted = min(counted, shared)
            needed = percent * (len(path) + len(probe))
            while True:
                left = len(probe) - (int(np.searchsorted(probe, path[counted - 1], side="right")) if counted else 0)
                best = int(overlap[counted]) + min(len(path) - counted, left)
                if best * (100 + percent) < needed:
                    break
                if counted == len(path):
                    yield self.order[i]
                    break
                part = path[counted:counted + step]
                at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
                overlap[counted + 1:counted + len(part) + 1] = overlap[counted] + np.cumsum(probe[at] == part)
                counted += len(part)


def _compare(k: int, percent: int):
    """Links ``(a, b)`` between each group's probes and its other documents; the probes' rows come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, probes = None, {}
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in _GROUP], axis=1)
            ids, is_probe = batch["doc_id"].to_numpy(), batch["probe"].to_numpy(zero_copy_only=False)
            found: list[tuple[int, int]] = []
            for words in slices(batch["text"]):
                text, value = shingles(words, k)
                bounds = np.searchsorted(text, np.arange(words.n_texts + 1))
                key, own, role = (x[words.first:words.first + words.n_texts] for x in (keys, ids, is_probe))
                edge = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1) | (role[1:] != role[:-1]), True])
                for i, j in zip(edge[:-1], edge[1:]):
                    sets = [value[bounds[m]:bounds[m + 1]] for m in range(i, j)]
                    if group is None or (key[i] != group).any():
                        group, probes = key[i], {}
                    if role[i]:
                        probes |= dict(zip(own[i:j], sets))
                    elif probes:
                        tree = PrefixTree(sets)
                        found += [(p, own[i + m]) for p, probe in probes.items() for m in tree.similar(probe, percent) if p != own[i + m]]
            a, b = (np.array([f[c] for f in found], dtype=np.int64) for c in (0, 1))
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _with_partners(prefixes: DataFrame, percent: int) -> DataFrame:
    """Rows of ``prefixes(shingle, doc_id, n)`` without documents that hold too few of its shingles for a partner.

    A similar document has ``percent`` of the shingles at least, and shares a part of these.
    """
    smallest = F.ceil(F.col("n") * percent / 100)
    held = prefixes.groupBy("doc_id").agg(F.count(F.lit(1)).alias("held"), F.min("n").alias("n"))
    enough = stored(held.filter(F.col("held") > F.floor(smallest / SHARED_PART)).select("doc_id"), "partnered")
    return keep_ids(prefixes, "doc_id", enough)


def _with_range(rows: DataFrame, low: str | Column, high: str) -> DataFrame:
    """``rows`` of shingles whose ``low`` and ``high`` differ: the least and greatest values among all rows of the shingle.

    A window reads all rows of a shingle in one task. Frequent shingles may be in a large part of all documents, so theirs
    are aggregated before the shuffle and joined back, which adaptive execution splits.
    """
    same = Window.partitionBy("shingle")
    rare = rows.filter("not often").withColumns({"low": F.min(low).over(same), "high": F.max(high).over(same)})
    common = rows.filter("often")
    ranges = common.groupBy("shingle").agg(F.min(low).alias("low"), F.max(high).alias("high"))
    return rare.unionByName(common.join(stored(ranges, "frequent-shingles"), "shingle"))


def _parts(n: Column) -> Column:
    """Numbers of the blocks that ``n`` documents are dealt to."""
    return F.sequence(F.lit(0).cast("bigint"), F.ceil(n / BLOCK) - 1)


def _part(doc_id: str, n: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.ceil(F.col(n) / BLOCK))


def _star_groups(pairs: DataFrame) -> DataFrame:
    """Groups that compare each ``a`` of ``pairs(a, b)`` with its partners, split where these are many."""
    sizes = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(-1).cast("bigint").alias("probe_part")
    members = pairs.join(sizes, "a").select(F.col("a").alias("hub"), none, _part("b", "n").alias("part"), F.col("b").alias("doc_id"), F.lit(False).alias("probe"))
    probes = sizes.select(F.col("a").alias("hub"), none, F.explode(_parts(F.col("n"))).alias("part"), F.col("a").alias("doc_id"), F.lit(True).alias("probe"))
    return members.union(probes)


def _hub_groups(members: DataFrame) -> DataFrame:
    """Groups that compare the outsiders of each hub with all of ``members(hub, doc_id, outside)``, block by block."""
    sizes = members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.count_if("outside").alias("n_out"))
    known = members.join(sizes, "hub")
    rest = known.select("hub", F.explode(_parts(F.col("n_out"))).alias("probe_part"), _part("doc_id", "n").alias("part"), "doc_id", F.lit(False).alias("probe"))
    probes = known.filter("outside").select("hub", _part("doc_id", "n_out").alias("probe_part"), F.explode(_parts(F.col("n"))).alias("part"), "doc_id", F.lit(True).alias("probe"))
    return rest.union(probes)


def _verified(docs: DataFrame, groups: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` of similar documents within the groups. Each group is small enough for one task."""
    groups = stored(groups, "comparisons")
    texts = keep_ids(docs, "doc_id", groups.select("doc_id"))
    rows = groups.join(texts, "doc_id").repartition(*_GROUP).sortWithinPartitions(*_GROUP, F.desc("probe"))
    return stored(rows.mapInArrow(_compare(k, percent), "a bigint, b bigint"), "similar")


def similarity_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs(doc_id, text)``.

    Documents link when ``|A & B| / |A | B| >= percent / 100`` over their distinct ``k``-word shingles
    (ASCII letters in lower case, words between white space; a shorter text is one shingle). The
    component is the smallest document id reachable by links. Texts that are null or hold no word
    have no shingles and link with nothing. Repeated rows get equal results; rows that share an id
    count as one document. Rows without an id keep a null component unless their text has a copy.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(_describe(k), _SET_SCHEMA), "shingle-sets")
    sets = described.filter("shingle is null").select("doc_id", "n", "s1", "s2")
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 1 / FREQUENT_SHARE shingles can pass, whatever the size of the data.
    often = (described.filter("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
                      .filter(F.col("seen") > max(2, FREQUENT_SHARE * total)).toArrow())
    known = often["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    frequent = spark.sparkContext.broadcast((known[order], often["seen"].to_numpy()[order]))

    copies = stored(sets.filter("n > 0").groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("first")), "copies")
    # One document stands for all with an equal set; where the filter lets others pass, their pairs are mapped to it.
    distinct = keep_ids(docs, "doc_id", copies.select("first"))
    listed = distinct.mapInArrow(_prefixes(k, percent, frequent), "shingle bigint, doc_id bigint, n int, often boolean")
    # Most shingles are in one document only. Frequent ones are dealt to several tasks here and need no look at the others.
    deal = Window.partitionBy("shingle", F.when(F.col("often"), F.pmod(F.xxhash64("doc_id"), F.lit(DEALT_TO))))
    several = listed.withColumns({"low": F.min("doc_id").over(deal), "high": F.max("doc_id").over(deal)}).filter("often or low <> high").drop("low", "high")
    partnered = stored(_with_partners(stored(several, "shared-prefixes"), percent), "shared-prefixes")
    shared = stored(_with_range(partnered, F.struct("doc_id", "n"), "doc_id").filter("low.doc_id <> high").drop("high")
                    .withColumnRenamed("low", "leader"), "shared-prefixes")

    firsts = stored(sets.filter("n > 0").join(copies, ["n", "s1", "s2"]).select("doc_id", "first").distinct(), "copies")
    equal = firsts.filter("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    def close_pairs(pairs: DataFrame) -> DataFrame:
        """Of ``(a, b, n)`` rows, one per shingle and with the smaller set's size, the pairs that share enough; each set under its smallest document."""
        left = firsts.select(F.col("doc_id").alias("a"), F.col("first").alias("a1"))
        right = firsts.select(F.col("doc_id").alias("b"), F.col("first").alias("b1"))
        close = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.min("n").alias("n")).filter(F.col("shared") > F.floor(F.col("n") / SHARED_PART))
        return (close.join(left, "a").join(right, "b").select(F.least("a1", "b1").alias("a"), F.greatest("a1", "b1").alias("b"))
                     .filter("a <> b").distinct())

    tried = stored(close_pairs(shared.filter("doc_id <> leader.doc_id").select(
        F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"), F.least("n", "leader.n").alias("n"))), "pairs")
    links = equal.union(_verified(docs, _star_groups(tried), k, percent))
    groups = stored(components(links), "components")

    labelled = shared.join(groups, shared.doc_id == groups.node, "left").select(
        "shingle", "doc_id", "n", "often", F.coalesce("component", "doc_id").alias("component"))
    # Most shingles have all their documents in one component by now.
    labelled = stored(_with_range(labelled, "component", "component").filter("low <> high").drop("low", "high", "often"), "split-prefixes")
    sizes = labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = (sizes.groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("all"),
                                            F.count(F.lit(1)).alias("parts")).filter("parts > 1")
                    .select("shingle", F.col("top.component").alias("largest"),
                            ((F.col("all") - F.col("top.size")) * F.col("all") > PAIRS_PER_SHINGLE).alias("crowded")))
    split = stored(_with_partners(stored(labelled.join(largest, "shingle"), "split-prefixes"), percent), "split-prefixes")
    outside, rest = (split.filter("not crowded").select("shingle", "largest", F.col("component").alias(f"c{x}"), F.col("doc_id").alias(x),
                                                        F.col("n").alias(f"n_{x}")) for x in "ab")
    # Two documents outside the largest component would meet twice; the order of their ids settles it.
    met = (outside.filter("ca <> largest").join(rest.drop("largest"), "shingle").filter("ca <> cb and (cb = largest or a < b)")
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("n_a", "n_b").alias("n")))
    more = close_pairs(met).join(tried, ["a", "b"], "left_anti")
    # Whoever meets at a crowded shingle is compared, so its pairs need no counting.
    crowds = (split.filter("crowded").join(firsts, "doc_id").groupBy(F.col("largest").alias("hub"), F.col("first").alias("doc_id"))
                   .agg(F.max(F.col("component") != F.col("largest")).alias("outside")))
    found = _verified(docs, _star_groups(more).union(_hub_groups(crowds)), k, percent)
    if not found.isEmpty():
        groups = stored(components(links.union(found)), "components")

    by_set = (firsts.join(groups, firsts.doc_id == groups.node, "left")
                    .select(firsts.doc_id, F.coalesce("component", "first").alias("component_id")))
    return (sets.join(by_set, "doc_id", "left")
                .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    All columns stay. Rows without an id stay. Of kept rows that are equal in ``doc_id`` and ``text``, one stays.
    """
    groups = stored(similarity_groups(docs, k, percent), "groups")
    kept = without_ids(docs, "doc_id", groups.filter("doc_id <> component_id").select("doc_id"))
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    maybe, single = split_by_ids(kept, "doc_id", repeated)
    return single.unionByName(maybe.dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the ``documents`` table: shingles of five words, similarity 0.8."""
    from tessera.session import read_table

    return similarity_groups(read_table(spark, base_dir, "documents"))
