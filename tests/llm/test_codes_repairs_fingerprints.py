"""Vector codes, turn repair and fingerprint groups against brute-force versions on small, made-up rows."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np
import pytest
import xxhash

from tessera.llm import simhash_groups, turn_repair, vector_codes


def brute_codes(vectors: np.ndarray, n_parts: int, n_entries: int, rounds: int):
    parts = vectors.reshape(len(vectors), n_parts, -1)
    book = parts[:n_entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = np.stack([((parts[:, p][:, None] - book[p][None]) ** 2).sum(axis=2) for p in range(n_parts)], axis=1)
        codes = distance.argmin(axis=2)
        if turn < rounds:
            for p in range(n_parts):
                for entry in set(codes[:, p].tolist()):
                    own = parts[codes[:, p] == entry, p]
                    book[p, entry] = own.sum(axis=0) // len(own)
    return codes, distance.min(axis=2).sum(axis=1), book


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).tolist()
    vectors[20] = vectors[3]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(301, None, 1, "x"), (302, [], 1, "x"), (303, [float("nan")] * 8, 1, "x"), (304, [1.0] * 7 + [None], 1, "x"), (305, [1.0] * 4, 1, "x"),
           (306, [float("inf")] * 8, 1, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, codes string")
    found, books = vector_codes.compress_vectors(df, n_parts=4, n_entries=10, rounds=3)
    codes, error, book = brute_codes(np.floor(256 * np.array(vectors)).astype(np.int64), 4, 10, 3)
    assert {r.vec_id: (list(r.codes), r.error) for r in found.collect()} == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, error))}
    assert (books == book).all()
    empty, books = vector_codes.compress_vectors(df.limit(0))
    assert empty.count() == 0 and books.size == 0


def test_bounds_spare_most_comparisons_and_change_no_code():
    """Well separated groups of points: after the first round hardly any part needs a full comparison."""
    rng = np.random.default_rng(6)
    centres = rng.integers(-5000, 5000, (12, 4))
    parts = np.concatenate([centre + rng.integers(-20, 20, (50, 4)) for centre in centres])
    history = [centres + 15]
    codes, bounds, stamps = np.zeros(600, dtype=np.int64), np.full(600, -1.0), np.zeros(600, dtype=np.int64)
    assert vector_codes.assign(parts, history, codes, bounds, stamps)[1] == 600
    for step in (9, 3, -2):
        history.append(centres + step)
        error, compared = vector_codes.assign(parts, history, codes, bounds, stamps)
        distance = ((parts[:, None] - history[-1][None]) ** 2).sum(axis=2)
        assert (codes == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all() and compared < 60


def least_audit(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and result by trying edits in order of cost and letters."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    seen, faults = set(), []
    for turn in turns:
        text = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        faults.append(None if not text or turn in seen else int(text[-1] not in ".!?"))
        seen.add(turn)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        steps = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            queue_cost = faults[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, out))
            if queue_cost is not None:
                steps += [(queue_cost, "K", i + 1, *turns[i])]
                steps += [(2 + queue_cost, "R", i + 1, role, turns[i][1]) for role in ("user", "assistant")]
        for more, letter, at, role, text in steps:
            if (state, role[:1]) in after:
                heapq.heappush(queue, (cost + more, audit + letter, at, after[state, role[:1]], (*out, (role, text))))


def made_up_chats(n: int, longest: int) -> list[list[tuple[str, str]]]:
    """Invented turns with every kind of fault."""
    rng = random.Random(8)
    return [[(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", "", " \n", "Why?", f"{rng.random()}."]))
             for _ in range(rng.randint(1, longest))] for _ in range(n)]


def test_repaired_conversations_match_brute_force(spark):
    chats = made_up_chats(60, 12)
    rows = [(i or None, t, role, text, "x") for i, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    rows += [(99, None, None, None, "x"), (99, None, "user", "Hi.", "x")]
    chats_by_id = {i or None: chat for i, chat in enumerate(chats)} | {99: [("", ""), ("user", "Hi.")]}
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, row_id string").repartition(5)
    summaries, repaired = turn_repair.repair_conversations(df)
    result: dict = {conv: [] for conv in chats_by_id}
    for r in sorted(repaired.collect(), key=lambda r: (r.row_id, r.slot)):
        result[r.conv_id].append((r.role, r.text))
    got = {r.conv_id: (r.cost, r.audit, result[r.conv_id]) for r in summaries.collect()}
    assert got == {conv: least_audit(chat) for conv, chat in chats_by_id.items()}
    summaries, repaired = turn_repair.repair_conversations(df.limit(0))
    assert summaries.count() == repaired.count() == turn_repair.turn_digests(repaired).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7])
def test_long_conversations_go_through_in_pieces(monkeypatch, piece):
    rng = random.Random(9)
    chats = [(100 * i, "".join(rng.choices("0123456789abcdef", k=rng.randint(1, 40)))) for i in range(80)]
    whole = turn_repair.repair(chats)
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    for one, other in zip(whole, turn_repair.repair(chats)):
        strip = [[(c["row_id"], c["slot"] < 0, c["role"]) for c in r.pop("changes")] for r in (one, other)]
        assert one == other and strip[0] == strip[1]


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def brute_groups(prints: list[int], max_bits: int) -> list[int]:
    group = list(range(len(prints)))
    for _ in prints:
        before = list(group)
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= max_bits:
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return group
    return group


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(10)
    base = [f"w{rng.randint(0, 500)}" for _ in range(300)]
    texts = [None, "", " \t\n", "É One", "é one", "one two three four", "ONE two\nthree  four"]
    for _ in range(60):     # near copies, and copies of these
        words = rng.choice([base, texts[-1].split()]).copy()
        words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    prints = [brute_fingerprint(t) for t in texts]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "", 1), (3, texts[3], 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, print int")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.print & (1 << 64) - 1, r.component_id) for r in simhash_groups.fingerprint_groups(df).collect())
    want = list(zip(range(len(texts)), prints, brute_groups(prints, 3)))
    assert got == sorted([*want, (-1, 0, 0), want[3]])
    assert simhash_groups.fingerprint_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("task_size", [4, 40, 1 << 15])
def test_crowded_regions_of_the_trie_are_split(spark, monkeypatch, task_size):
    """Most values lie within a few bits of one another."""
    monkeypatch.setattr(simhash_groups, "TASK_SIZE", task_size)
    rng = random.Random(11)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 9))) & (1 << 64) - 1 for _ in range(150)}
    prints = list(prints | {rng.getrandbits(64) for _ in range(50)} | {0, (1 << 64) - 1})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_groups.close_prints(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(signed)))
    for _ in signed:
        for a, b in links:
            group[at[a]] = group[at[b]] = min(group[at[a]], group[at[b]])
    assert group == brute_groups(prints, 3)
