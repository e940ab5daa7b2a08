"""Finds benchmark passages in documents by Wu-Manber multi-pattern search over words.

A pattern is a run of ``window`` consecutive words of a benchmark item; a shorter item is one pattern. The
search looks at a block of two words at a time. A *shift table* says how far each block lies from the end of
a pattern at least; a block that no pattern holds lets the search skip every position that would contain it,
so most text is looked at once in nine words. Where a pattern may end, the hash of its last and first block
selects the patterns to try, and their words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordarrays import ALPHANUMERIC, mix, slices

#: Benchmark words searched for in one pass; a larger benchmark takes several passes over each batch.
PASS_WORDS = 1_000_000

_FIRST, _LAST = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def _blocks(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the block of ``width`` words that ends at each position (the first ones are cut short)."""
    out = words.copy()
    if width > 1:
        out[1:] += words[:-1] * _FIRST
    return out


class Patterns:
    """All patterns of one length: shift table, suffix buckets and the words themselves."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> None:
        self.length, self.width = length, min(2, length)
        self.words, self.starts, self.owners = words, starts, owners
        blocks = _blocks(words, self.width)
        reach = length - self.width + 1     # blocks in a pattern; also the longest safe shift
        held = np.concatenate([blocks[starts + length - 1 - s] for s in range(reach)])
        order = np.argsort(held, kind="stable")     # equal blocks keep the smallest shift first
        held = held[order]
        new = np.r_[True, held[1:] != held[:-1]]
        self.block, self.shift = held[new], (order // len(starts))[new]
        self.reach = reach
        key = self._key(blocks, starts + length - 1)
        order = np.argsort(key, kind="stable")
        self.key, self.starts, self.owners = key[order], starts[order], owners[order]

    def _key(self, blocks: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(blocks[end] * _LAST + blocks[end - self.length + self.width])

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, owner)`` of every occurrence within the texts that begin at word positions ``bounds``."""
        none = np.zeros(0, dtype=np.int64)
        if len(words) < self.length:
            return none, none
        blocks = _blocks(words, self.width)
        # Every pattern holds exactly one of these positions, whatever the text it starts in.
        looked = np.arange(self.width - 1, len(words), self.reach)
        at = np.minimum(np.searchsorted(self.block, blocks[looked]), len(self.block) - 1)
        known = self.block[at] == blocks[looked]
        looked, shift = looked[known], self.shift[at[known]]
        steps = self.reach - shift
        end = np.repeat(looked + shift, steps) + np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
        end = end[(end >= self.length - 1) & (end < len(words))]
        text = np.searchsorted(bounds, end, side="right")
        end = end[np.searchsorted(bounds, end - self.length + 1, side="right") == text]
        key = self._key(blocks, end)
        low, high = np.searchsorted(self.key, key), np.searchsorted(self.key, key, side="right")
        tries = high - low
        start = np.repeat(end - self.length + 1, tries)
        pattern = np.repeat(low, tries) + np.arange(tries.sum()) - np.repeat(np.cumsum(tries) - tries, tries)
        for j in range(self.length):
            same = words[start + j] == self.words[self.starts[pattern] + j]
            start, pattern = start[same], pattern[same]
        return start, self.owners[pattern]


def build_patterns(texts: pa.Array, window: int) -> list[Patterns]:
    """Search tables for the items' texts, one per pattern length."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    words, before = [], 0
    for part in slices(texts, ALPHANUMERIC):
        h, bounds = part.hashes(), part.bounds()
        for i in range(part.n_texts):
            n = int(bounds[i + 1] - bounds[i])
            if n:
                length = min(n, window)
                starts = np.arange(n - length + 1) + bounds[i] + before
                by_length.setdefault(length, []).append((starts, np.full(len(starts), part.first + i)))
        words.append(h)
        before += len(h)
    every = np.concatenate(words) if words else np.zeros(0, dtype=np.uint64)
    return [Patterns(length, every, *(np.concatenate(c) for c in zip(*found))) for length, found in sorted(by_length.items())]


def _search(tables, last: bool):
    """One pass: adds the words hit and the items found to each document's row. The last one lets go of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, ids = tables.value
        for batch in batches:
            hit_before, items_before = batch["hit"], batch["items"]
            for part in slices(batch["text"], ALPHANUMERIC):
                words, bounds = part.hashes(), part.bounds()
                hit = np.zeros(len(words) + 1, dtype=np.int64)
                found: list[set] = [set() for _ in range(part.n_texts)]
                for table in patterns:
                    start, owner = table.find(words, bounds[:-1])
                    np.add.at(hit, start, 1)
                    np.add.at(hit, start + table.length, -1)
                    for text, item in set(zip(part.text[start].tolist(), owner.tolist())):
                        if ids[item] is not None:
                            found[text].add(ids[item])
                covered = np.cumsum(hit[:-1]) > 0
                masks, items, n_hit = [], [], []
                for i in range(part.n_texts):
                    mask = covered[bounds[i]:bounds[i + 1]]
                    old = hit_before[part.first + i].as_py()
                    if old:
                        mask = mask | np.unpackbits(np.frombuffer(old, dtype=np.uint8), count=len(mask)).astype(bool)
                    masks.append(np.packbits(mask).tobytes() if mask.any() else b"")
                    n_hit.append(int(mask.sum()))
                    items.append(sorted(found[i].union(items_before[part.first + i].as_py() or ())))
                yield pa.record_batch(
                    [batch["doc_id"].slice(part.first, part.n_texts),
                     pa.nulls(part.n_texts, pa.string()) if last else batch["text"].slice(part.first, part.n_texts),
                     pa.array(masks, pa.binary()), pa.array(items, pa.list_(pa.string())),
                     pa.array(np.diff(bounds).astype(np.int64)), pa.array(n_hit, pa.int64())],
                    names=["doc_id", "text", "hit", "items", "n_words", "n_hit"])
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` per row of ``docs(doc_id, text)``, for ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, compared without regard to
    ASCII case. A word is hit when it lies inside an occurrence of ``window`` consecutive words of an item,
    or of a whole shorter item. ``items`` lists the ids of the items found, sorted as text, each once.
    Null and empty texts have no words; an item without words matches nothing; an item without an id hits
    words but is not listed. Repeated rows get equal results, and other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text string, hit binary, items array<string>, n_words bigint, n_hit bigint"

    def add_pass(rows: DataFrame, ids: list, texts: list, last: bool) -> DataFrame:
        tables = context.broadcast((build_patterns(pa.array(texts, pa.string()), window), ids))
        return rows.select("doc_id", "text", "hit", "items").mapInArrow(_search(tables, last), schema)

    ids, texts, size = [], [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null").toLocalIterator():
        ids.append(item[0])
        texts.append(item[1])
        size += len(item[1]) // 4
        if size >= PASS_WORDS:
            rows = add_pass(rows, ids, texts, last=False)
            ids, texts, size = [], [], 0
    rows = add_pass(rows, ids, texts, last=True)
    return rows.select("doc_id", "n_words", "n_hit", "items")


def contamination_report(spark, base_dir: str) -> DataFrame:
    """How much of each document in ``documents`` repeats items of ``benchmark``, by windows of ten words."""
    from tessera.session import read_table

    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
