"""Toxic spans and document scores by a linear-chain conditional random field over words.

The labels say which documents are toxic, not which words. Words and word beginnings that turn up in
toxic documents far more often than elsewhere, next to different neighbours, label the tokens the field is
trained on. Different neighbours matter: all words of a toxic document with many copies are frequent among
toxic documents, but always in the same place.

Each line of a text is one chain. Forward-backward sums give every word's probability of being toxic. The
highest one and the expected number of toxic words make up the document's score, calibrated on the labelled
documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import keep_ids, stored
from tessera.llm.wordarrays import ALPHANUMERIC, Words, mix, slices

#: The training sample: at most so many documents of each label, and so many characters of each.
SAMPLE_DOCS = 1500
SAMPLE_CHARS = 3_000_000
#: Words in the chains that the field is fitted on.
TRAINING_WORDS = 200_000
#: Longer lines are fitted in pieces of so many words, so that no line is too long for the training sample.
PIECE_WORDS = 1000
#: Bytes of word beginnings that serve as features beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
#: Evidence (log-likelihood ratio) that makes a word or beginning a mark of toxic documents.
EVIDENCE = 20.0

_KINDS = mix(np.arange(1, len(BEGINNINGS) + 2, dtype=np.uint64))


def _features(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One column of feature hashes per kind: the word, then its beginnings (0 where the word is too short)."""
    columns = [words.part_hashes(start, end) ^ _KINDS[0]]
    for size, kind in zip(BEGINNINGS, _KINDS[1:]):
        longer = end - start > size
        column = np.zeros(len(start), dtype=np.uint64)
        column[longer] = words.part_hashes(start[longer], start[longer] + size) ^ kind
        columns.append(column)
    return np.stack(columns, axis=1)


class Chains:
    """Word sequences of different lengths, walked in step: position ``t`` of all of them at once."""

    def __init__(self, start: np.ndarray, length: np.ndarray) -> None:
        order = np.argsort(-length, kind="stable")
        self.start, length = start[order], length[order]
        longest = int(length[0]) if len(length) else 0
        self.active = np.searchsorted(-length, -np.arange(longest), side="left")   # chains longer than t

    def marginals(self, score: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of label 1, and the expected number of each pair of neighbouring labels."""
        emit = np.exp(np.clip(score, -25, 25))
        (t00, t01), (t10, t11) = np.exp(trans)
        forward, backward = np.zeros(len(score)), np.zeros(len(score))
        pairs = np.zeros((2, 2))
        a = np.full(len(self.start), 0.5)
        for t, n in enumerate(self.active):
            at, a = self.start[:n] + t, a[:n]
            one, none = (a, 1 - a) if t else (np.full(n, 0.5), np.full(n, 0.5))
            up = (none * t01 + one * t11) * emit[at] if t else emit[at]
            down = none * t00 + one * t10 if t else 1.0
            a = up / (up + down)
            forward[at] = a
        b = np.zeros(0)
        for t in range(len(self.active) - 1, -1, -1):
            n = self.active[t]
            at = self.start[:n] + t
            now = np.full(n, 0.5)
            if len(b):
                after = at[:len(b)] + 1
                e1, e0 = emit[after] * b, 1 - b
                f = forward[at[:len(b)]]
                p = np.stack([(1 - f) * t00 * e0, (1 - f) * t01 * e1, f * t10 * e0, f * t11 * e1])
                pairs += (p / p.sum(axis=0)).sum(axis=1).reshape(2, 2)
                up, down = t10 * e0 + t11 * e1, t00 * e0 + t01 * e1
                now[:len(b)] = up / (up + down)
            backward[at] = now
            b = now
        joint = forward * backward
        return joint / (joint + (1 - forward) * (1 - backward)), pairs


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every chain: the words of one line of one text."""
    if not len(words.text):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    line = np.cumsum(np.r_[0, words.data == 10])[words.start]
    new = np.r_[True, (line[1:] != line[:-1]) | (words.text[1:] != words.text[:-1])]
    start = np.flatnonzero(new)
    return start, np.diff(np.r_[start, len(line)])


def _pieces(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chains in the same order, those of more than ``PIECE_WORDS`` words as several."""
    n = -(-length // PIECE_WORDS)
    skipped = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * PIECE_WORDS
    return np.repeat(start, n) + skipped, np.minimum(np.repeat(length, n) - skipped, PIECE_WORDS)


@dataclass
class ToxicityModel:
    """Feature weights, label transitions and the calibration of document scores."""

    known: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.uint64))
    weight: np.ndarray = field(default_factory=lambda: np.zeros(1))
    bias: float = -25.0
    trans: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([-25.0, 0.0, 0.0]))

    def word_marginals(self, words: Words) -> np.ndarray:
        """Probability of being toxic for every word."""
        _, at, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        features = _features(words, words.start[at], words.end[at])
        found = np.minimum(np.searchsorted(self.known, features), len(self.known) - 1)
        score = self.bias + np.where(self.known[found] == features, self.weight[found], 0.0).sum(axis=1)
        return Chains(*_lines(words)).marginals(score[inverse], self.trans)[0]

    @staticmethod
    def summary(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """Per document: 1, the log-odds of its most suspicious word, and the toxic words expected."""
        top = np.full(n_texts, 1e-6)
        np.maximum.at(top, text, np.minimum(p, 1 - 1e-6))
        expected = np.bincount(text, np.where(p > 0.5, p, 0), n_texts)
        return np.stack([np.ones(n_texts), np.log(top / (1 - top)), np.log1p(expected)], axis=1)

    def document_scores(self, p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.summary(p, text, n_texts) @ self.scale, -30, 30)))


def _marks(feature: np.ndarray, words_text: np.ndarray, previous: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
    """Which of the ``n`` features mark toxic documents. ``feature`` has a column per kind, ``n`` for none."""
    docs = np.zeros((2, n + 1))
    places = np.zeros(n + 1)
    for column in feature.T:
        pair = np.unique(column * len(toxic) + words_text)
        for label in (0, 1):
            docs[label] += np.bincount((pair // len(toxic))[toxic[pair % len(toxic)] == label], minlength=n + 1)
        of_toxic = toxic[words_text] == 1
        place = np.unique(mix(column[of_toxic].astype(np.uint64)) ^ previous[of_toxic], return_index=True)[1]
        places += np.bincount(column[of_toxic][place], minlength=n + 1)
    share = max((toxic == 1).mean(), 1e-9)
    seen = np.minimum(docs[1], places)      # copies of one passage count once
    total = seen + docs[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * (np.where(seen > 0, seen * np.log(seen / (total * share)), 0)
                        + np.where(docs[0] > 0, docs[0] * np.log(docs[0] / (total * (1 - share))), 0))
    return ((evidence > EVIDENCE) & (seen > 0.9 * total))[:n]


def fit(texts: list[str], toxic: np.ndarray, share: float | None = None, rounds: int = 60) -> ToxicityModel:
    """A model of the labelled texts; without texts of both labels, one that finds nothing toxic.

    ``share`` is the part of all labelled documents that is toxic, where the sample's own part differs.
    """
    if not (toxic == 1).any() or not (toxic == 0).any():
        return ToxicityModel()
    parts = list(slices(pa.array(texts, pa.string()), ALPHANUMERIC))
    hashes = np.concatenate([w.hashes() for w in parts])
    text = np.concatenate([w.text + w.first for w in parts])
    starts, lengths, before = [], [], 0
    for w in parts:
        s, n = _lines(w)
        starts.append(s + before)
        lengths.append(n)
        before += len(w.text)
    start, length = _pieces(np.concatenate(starts), np.concatenate(lengths))
    features = np.concatenate([_features(w, w.start, w.end) for w in parts])
    known, index = np.unique(features, return_inverse=True)
    index = index.reshape(features.shape)
    index = np.where(features == 0, len(known), index)
    del features
    previous = np.r_[np.zeros(1, dtype=np.uint64), hashes[:-1]]
    marks = np.r_[_marks(index, text, previous, toxic, len(known)), False]
    label = marks[index].any(axis=1) & (toxic[text] == 1)

    # Chains with toxic words first, then as many words again of clean documents.
    has = np.add.reduceat(label, start) > 0
    chosen = []
    for group in (np.flatnonzero(has), np.flatnonzero(toxic[text[start]] == 0)):
        group = group[np.argsort(mix(group.astype(np.uint64)))]
        chosen.append(group[np.cumsum(length[group]) <= TRAINING_WORDS // 2])
    chosen = np.concatenate(chosen)
    start, length = start[chosen], length[chosen]
    rows = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    chain_start = np.cumsum(length) - length
    y, index = label[rows].astype(float), index[rows]
    used = np.unique(index)
    used = used[used < len(known)]
    index = np.searchsorted(used, index)        # "none" becomes len(used)
    chains = Chains(chain_start, length)
    inner = np.ones(len(y), dtype=bool)
    inner[chain_start] = False
    inner = np.flatnonzero(inner)
    observed = np.bincount((2 * y[inner - 1] + y[inner]).astype(int), minlength=4).reshape(2, 2)

    model = ToxicityModel(known[used], np.zeros(len(used)), -2.0)
    weight, trans = np.zeros(len(used) + 1), np.zeros((2, 2))
    squares, t_squares, b_square = np.full(len(used) + 1, 1e-8), np.full((2, 2), 1e-8), 1e-8
    for _ in range(rounds):
        p, pairs = chains.marginals(model.bias + weight[index].sum(axis=1), trans)
        gap = y - p
        gradient = sum(np.bincount(column, gap, len(used) + 1) for column in index.T) - 0.05 * weight
        gradient[-1] = 0
        squares += gradient ** 2
        weight += 0.5 * gradient / np.sqrt(squares)
        t_gradient = observed - pairs - 0.05 * trans
        t_squares += t_gradient ** 2
        trans += 0.2 * t_gradient / np.sqrt(t_squares)
        b_square += gap.sum() ** 2
        model.bias += 0.2 * gap.sum() / np.sqrt(b_square)
    keep = np.abs(weight[:-1]) > 1e-3
    if keep.any():
        model.known, model.weight = known[used][keep], weight[:-1][keep]
    model.trans = trans

    x = np.concatenate([model.summary(model.word_marginals(w), w.text, w.n_texts) for w in parts])
    scale = np.zeros(3)
    own = toxic.mean()
    share = own if share is None else share
    weigh = np.where(toxic == 1, share / own, (1 - share) / (1 - own))
    for _ in range(25):     # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        hessian = (x * (weigh * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        scale += np.linalg.solve(hessian, x.T @ (weigh * (toxic - p)) - 0.05 * scale)
    model.scale = scale
    return model


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on a bounded sample of ``docs(doc_id, text)`` with ``labels(doc_id, toxic)`` of 0 or 1.

    The sample takes the documents of each label in the order of a hash of their id, up to
    ``SAMPLE_DOCS`` documents and ``SAMPLE_CHARS`` characters; a text that no longer fits is passed over for the
    next ones. Where all texts of a label are too long, the beginning of one stands for it. Null labels and texts,
    and labels without a document, are left out.
    """
    given = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    share = given.filter("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    too_long = F.length("text") > SAMPLE_CHARS
    usable = docs.filter("text is not null").groupBy("doc_id").agg(F.min(too_long).alias("too_long"))
    usable = stored(given.filter("toxic in (0, 1)").join(usable, "doc_id"), "labelled-ids")
    ids = reduce(DataFrame.union, (usable.filter(F.col("toxic") == label).orderBy("too_long", order, "doc_id").limit(SAMPLE_DOCS)
                                   for label in (0, 1)))
    ids = stored(ids.select("doc_id", "toxic"), "sample-ids")
    # At most 2 * SAMPLE_DOCS ids; their texts are the bounded sample that one task trains on.
    sample = (keep_ids(docs.select("doc_id", "text").filter("text is not null"), "doc_id", ids.select("doc_id"))
              .join(F.broadcast(ids), "doc_id").select("toxic", too_long.alias("too_long"), order.alias("o"), "doc_id", "text")
              .repartition(1).sortWithinPartitions("toxic", "too_long", "o", "doc_id", "text"))
    model = sample.select("toxic", "text").mapInArrow(_fit_sample(share), "model binary").first()
    return pickle.loads(model[0]) if model else ToxicityModel()


def _fit_sample(share: float | None):
    """Trains on the task's rows, sorted by label with too long texts last, and returns the model as its only row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, chars = [], [], [0, 0]
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                if not chars[label]:
                    text = text[:SAMPLE_CHARS]
                if chars[label] + len(text) <= SAMPLE_CHARS:
                    chars[label] += len(text)
                    texts.append(text)
                    toxic.append(label)
        if texts:
            yield pa.record_batch([pa.array([pickle.dumps(fit(texts, np.array(toxic), share))], pa.binary())], names=["model"])
    return run


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ToxicityModel = model.value
        for batch in batches:
            for words in slices(batch["text"], ALPHANUMERIC):
                p = m.word_marginals(words) if len(words.text) else np.zeros(0)
                score = m.document_scores(p, words.text, words.n_texts)
                spans: list[list] = [[] for _ in range(words.n_texts)]
                bad = np.flatnonzero(p > 0.5)
                if len(bad):
                    chars = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
                    ends = np.flatnonzero(np.r_[np.diff(bad) != 1, True] | np.r_[words.text[bad[1:]] != words.text[bad[:-1]], True])
                    begins = np.r_[0, ends[:-1] + 1]
                    origin = words.offsets[words.text[bad]]
                    for i, j in zip(begins, ends):
                        spans[words.text[bad[i]]].append({"start": int(chars[words.start[bad[i]]] - chars[origin[i]]),
                                                          "end": int(chars[words.end[bad[j]]] - chars[origin[i]])})
                yield pa.record_batch(
                    [batch["doc_id"].slice(words.first, words.n_texts), pa.array(score),
                     pa.array((score >= 0.5).astype(np.int32)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["doc_id", "score", "predicted", "spans"])
    return run


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted, spans)`` per row of ``docs(doc_id, text)``.

    ``score`` is between 0 and 1, ``predicted`` is 1 from 0.5 on, and ``spans`` lists the toxic passages as
    character offsets (end exclusive). Null texts count as empty, and empty texts get the score of a text
    without suspicious words. Repeated rows get equal results; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        _score(shared), f"doc_id {id_type}, score double, predicted int, spans array<struct<start: bigint, end: bigint>>")


def held_out() -> Column:
    """True for ids kept for testing: those whose text form has a CRC-32 divisible by five (false for null)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark, base_dir: str) -> DataFrame:
    """Scores of all ``documents``, learnt from ``labels``; one id in five is held out of the training."""
    from tessera.session import read_table

    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = train(docs, labels.filter(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")
