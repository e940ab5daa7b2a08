"""Near-duplicate groups of documents whose 64-bit fingerprints differ in few bits, by joining a binary trie with itself.

A fingerprint's path through the trie is its bits, highest first. The join walks pairs of nodes together: from a
pair it goes on to the pairs of their children, adds up the bits in which the two paths differ, and leaves a pair as
soon as the allowed number is exceeded. Near the root nearly all pairs would survive. But if two fingerprints differ
in at most ``max_bits`` bits, then one of their halves differs in at most half as many. So the trie is walked twice,
once with the halves swapped, and allows only half of the differences in the upper 32 bits.

The upper part of the walk is done on tables of nodes with their sizes: pairs of nodes with too many fingerprints for
one task are replaced by the pairs of their children, however crowded a region is. The lower part is done in tasks,
one per remaining pair. A task reports its groups by one link per fingerprint, not by all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.storage import stored
from tessera.session import read_table

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints joined in one task.
TASK_SIZE = 1 << 15
#: Levels of the trie that one step of the upper walk goes down.
STEP = 4
#: Node pairs that a task holds at once; more wait on a stack.
PAIRS = 1 << 18
#: Shingle hashes whose bits are counted at once.
HASHES = 1 << 16

_SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None) -> int:
    """A bit is one if it is set in more than half of the hashes of the text's word shingles, repeats included."""
    words = (text or b"").translate(_SMALL).split()     # splits at ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(SHINGLE_WORDS, len(words))
    start = np.concatenate([[0], end[:-1] + 1])[:len(words) - size + 1]
    n = len(start)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, HASHES):
        spans = zip(start[first:first + HASHES].tolist(), end[size - 1:][first:first + HASHES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array((fingerprint(text.as_py()) for text in batch["text"]), pa.int64(), size=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], names=["doc_id", "print"])


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of ``a[i]`` and ``b[i]``; ``root`` names the smallest member of each member's group."""
    while True:
        ra, rb = root[a], root[b]
        differ = ra != rb
        if not differ.any():
            return
        np.minimum.at(root, np.maximum(ra, rb)[differ], np.minimum(ra, rb)[differ])
        while (shorter := root[root]).tobytes() != root.tobytes():
            root[:] = shorter


def linked_prints(keys: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int, differing: int, max_bits: int) -> np.ndarray:
    """Walks the subtrees of two trie nodes together and returns, per key, the smallest index of its group.

    ``keys`` are sorted and distinct; ``left`` and ``right`` are the ranges ``(first, end)`` of the two nodes' keys,
    whose common depth is ``depth`` and whose paths differ in ``differing`` bits. A node may be joined with itself.
    """
    root = np.arange(len(keys))
    waiting = [(depth, np.array([[*left, *right, differing]]))]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > PAIRS:
            waiting += [(depth, pairs[:PAIRS]), (depth, pairs[PAIRS:])]
            continue
        a, a_end, b, b_end, differing = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        one, other = a[single], b[single]       # nothing branches below: compare the rest of both paths at once
        close = np.bitwise_count(keys[one] ^ keys[other]) <= max_bits
        _join_groups(root, one[close], other[close])
        a, a_end, b, b_end, differing = pairs[~single].T
        if not len(a):
            continue
        bit = np.uint64(63 - depth)
        split = [np.clip(np.searchsorted(keys, ((keys[x] >> bit) | np.uint64(1)) << bit), x, end) for x, end in ((a, a_end), (b, b_end))]
        halves_a, halves_b = ((a, split[0]), (split[0], a_end)), ((b, split[1]), (split[1], b_end))
        allowed = max_bits // 2 if depth < 32 else max_bits
        children = []
        for i in (0, 1):
            for j in (0, 1):
                (x, x_end), (y, y_end), total = halves_a[i], halves_b[j], differing + (i != j)
                keep = (x < x_end) & (y < y_end) & (total <= allowed)
                if i > j:
                    keep &= a != b      # a node joined with itself has this pair already
                children.append(np.stack([x, x_end, y, y_end, total], axis=1)[keep])
        waiting.append((depth + 1, np.concatenate(children)))
    return root


def _walk_pair(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1).to_pylist()[0]
        key, on_right = table["key"].to_numpy().view(np.uint64), table["on_right"].to_numpy()
        sides = [np.sort(key[~on_right]), np.sort(key[on_right])]
        if not len(sides[1]):
            keys, left = sides[0], (0, len(sides[0]))
            right = left
        else:
            swap = int(sides[0][0] > sides[1][0])       # two nodes of one depth: all keys of one come first
            keys = np.concatenate([sides[swap], sides[1 - swap]])
            left, right = (0, len(sides[swap])), (len(sides[swap]), len(keys))
        root = linked_prints(keys, left, right, first["depth"], first["differing"], max_bits)
        member = np.flatnonzero(root != np.arange(len(keys)))
        links = [keys[member], keys[root[member]]]
        if first["swapped"]:
            links = [(x << np.uint64(32)) | (x >> np.uint64(32)) for x in links]
        return pa.table({"a": links[0].view(np.int64), "b": links[1].view(np.int64)})
    return run


def _node(key: str, depth: int) -> Column:
    """The path of ``depth`` bits that leads to the node above ``key``."""
    return F.shiftrightunsigned(F.col(key), 64 - depth) if depth else F.lit(0).cast("bigint")


def close_prints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``prints(print)`` differing in ``max_bits`` bits or fewer.

    Values joined by a chain of such pairs are connected by the links, too; not every pair has a link of its own.
    """
    swap = F.shiftleft("print", 32).bitwiseOR(F.shiftrightunsigned("print", 32))
    keys = prints.select(F.lit(False).alias("swapped"), F.col("print").alias("key")).union(
        prints.select(F.lit(True), swap))
    size = prints.count()
    pairs = prints.sparkSession.createDataFrame(
        [(swapped, 0, 0, 0, size, size) for swapped in (False, True)],
        "swapped boolean, a bigint, b bigint, differing int, size_a bigint, size_b bigint")
    members = []
    for depth in range(0, 64 + STEP, STEP):
        fits = F.when(F.col("a") == F.col("b"), F.col("size_a")).otherwise(F.col("size_a") + F.col("size_b")) <= TASK_SIZE
        whole = pairs.filter(fits).select("swapped", "a", "b", "differing")
        here = keys.withColumn("node", _node("key", depth))
        for side, other in (("a", "b"), ("b", "a")):
            nodes = whole.withColumn("node", F.col(side)).filter("true" if side == "a" else "a <> b")
            members.append(nodes.join(here, ["swapped", "node"]).select(
                "swapped", F.lit(depth).alias("depth"), "a", "b", "differing", F.lit(side == "b").alias("on_right"), "key"))
        crowded = pairs.filter(~fits)
        if depth == 64 or crowded.isEmpty():
            break
        below = stored(keys.groupBy("swapped", _node("key", depth + STEP).alias("node")).agg(F.count(F.lit(1)).alias("size")), "trie-nodes")
        allowed = max_bits // 2 if depth < 32 else max_bits
        masks = F.array([F.lit(mask).cast("bigint") for mask in range(1 << STEP) if mask.bit_count() <= allowed])
        left = below.select("swapped", F.shiftrightunsigned("node", STEP).alias("a"), F.col("node").alias("child_a"), F.col("size").alias("n_a"))
        right = below.select("swapped", F.col("node").alias("child_b"), F.col("size").alias("n_b"))
        pairs = (crowded.select("swapped", "a", "b", "differing").join(left, ["swapped", "a"])
                 .withColumn("mask", F.explode(masks))
                 .withColumn("differing", (F.col("differing") + F.bit_count("mask")).cast("int")).filter(F.col("differing") <= allowed)
                 .withColumn("child_b", F.shiftleft("b", STEP).bitwiseOR(F.col("child_a").bitwiseAND(F.lit((1 << STEP) - 1)).bitwiseXOR(F.col("mask"))))
                 .join(right, ["swapped", "child_b"]).filter("a <> b or child_a <= child_b")
                 .select("swapped", F.col("child_a").alias("a"), F.col("child_b").alias("b"), "differing",
                         F.col("n_a").alias("size_a"), F.col("n_b").alias("size_b")))
        pairs = stored(pairs, "trie-pairs")
    together = members[0]
    for more in members[1:]:
        together = together.union(more)
    return together.groupBy("swapped", "depth", "a", "b").applyInArrow(_walk_pair(max_bits), "a bigint, b bigint")


def fingerprint_groups(docs: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(doc_id, print, component_id)`` per row of ``docs(doc_id, text)``.

    ``print`` is the text's fingerprint over shingles of three words (fewer words: all of them), with ASCII capitals
    as small letters. Two rows are linked if their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included. Null and wordless texts
    have the fingerprint zero, which is linked like any other. Rows without an id take part and get the group's
    smallest id, null if it has none; repeated rows are all returned. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints, "doc_id bigint, print bigint"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(close_prints(distinct.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = stored(rooted.join(first, "component").select("print", "component_id"), "fingerprint-groups")
    return prints.join(members, "print").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every row of ``documents``."""
    groups = fingerprint_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
