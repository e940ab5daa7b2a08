"""Repairs the order of turns in damaged conversations with the cheapest edits.

A repaired conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant. Turns are kept (K), given another role (R) or deleted (D), and empty ones are inserted (I). Costs: R 2, D 3,
I 2, and 1 for every turn cut off mid-sentence that stays. Blank and repeated turns have to go.

The states "nothing yet, system, user, assistant came last", once before every turn, are the nodes of a graph whose
arcs are edits. A pass from the last turn to the first gives every node's least cost and leaves the arcs on cheapest
paths. No two arcs of a node share a letter, so its least letter begins its least audit. From there, lengths double:
the pointer over ``2 n`` edits is the pointer over ``n`` followed twice, and nodes are ranked by their next ``2 n``
edits through the ranks of both halves. Conversations of equal final rank need the same edits, so of each rank only
one path is read off the pointers.

Rows are numbered by range, not by conversation, and only one character per turn is brought together for a
conversation: as much as the audit itself, which has to be one text. Long conversations go through the graph in pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.operators.windows import dense_row_ids

WHITE_SPACE = " \t\n\x0b\f\r"
#: Turns of one piece of a conversation, and of one batch of short ones.
PIECE = 1 << 16
#: Rows whose characters are joined before a conversation is brought together.
CHUNK = 4096

START, SYSTEM, USER, ASSISTANT = range(4)
#: What may come after each state, by the role's initial.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The state after a turn with a role of our choice.
CHOSEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua-"
SOUND, CUT_OFF, BLANK, REPEATED = range(4)
#: Costs after the last turn, and the inserts that are still needed there.
END = (0, 4, 2, 0)
LETTERS = " DIKR"

SUMMARY = ("cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, audit string, "
           "changes array<struct<row_id: bigint, slot: int, role: string>>")


@cache
def _layer(kind: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple[int, ...], tuple[int, ...]]:
    """One turn's nodes: costs less their minimum, that minimum, each node's letter and where it leads.

    Targets from 4 on are nodes after the turn; smaller ones are nodes before it.
    """
    initial, fault = INITIALS[int(kind, 16) // 4], int(kind, 16) % 4
    arcs = [[(3 + after[state], "D", state + 4)] for state in range(4)]
    if fault in (SOUND, CUT_OFF):
        for state in range(4):
            chosen = CHOSEN[state]
            arcs[state].append((2 + fault + after[chosen], "R", chosen + 4))
            if initial in FOLLOWS[state]:
                kept = FOLLOWS[state][initial]
                arcs[state].append((fault + after[kept], "K", kept + 4))
    costs = [min(options)[0] for options in arcs]
    for _ in range(3):
        costs = [min(cost, 2 + costs[CHOSEN[state]]) for state, cost in enumerate(costs)]
    for state in range(4):
        arcs[state].append((2 + costs[CHOSEN[state]], "I", CHOSEN[state]))
    best = [min((letter, to) for cost, letter, to in options if cost == costs[state]) for state, options in enumerate(arcs)]
    least = min(costs)
    return tuple(c - least for c in costs), least, tuple(LETTERS.index(letter) for letter, _ in best), tuple(to for _, to in best)


def _costs_before(kinds: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, list]:
    """Relative costs before the first turn, what to add to them, and the layers of all turns."""
    total, layers = 0, []
    for kind in reversed(kinds):
        layer = _layer(kind, after)
        after, total = layer[0], total + layer[1]
        layers.append(layer)
    return after, total, layers[::-1]


def _edits(sequences: list[tuple[list, int, bool]]) -> list[list[tuple[int, int, int]]]:
    """Per sequence ``(layers, first state, is the end)`` its least audit as ``(turn, letter, state before)``."""
    letters, targets, starts = [], [], []
    for layers, state, is_end in sequences:
        starts.append(4 * len(letters) + state)
        letters += [layer[2] for layer in layers]
        targets += [layer[3] for layer in layers]
        letters.append((0, 2, 2, 0) if is_end else (0, 0, 0, 0))
        targets.append((0, USER, ASSISTANT, 3) if is_end else (0, 1, 2, 3))
    letter = np.array(letters).ravel()
    pointer = (np.array(targets) + 4 * np.arange(len(targets))[:, None]).ravel()
    rank = letter * 4 + np.arange(len(letter)) % 4
    pointers = [pointer]
    starts = np.array(starts)
    while (letter[pointers[-1][starts]] > 0).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    # The last pointers reach every end, but the ranks of as many edits are one step behind them.
    rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
    paths: dict[int, list[tuple[int, int, int]]] = {}
    for start, of_start in zip(starts.tolist(), rank[starts].tolist()):
        if of_start not in paths:
            needed = next(i for i, jump in enumerate(pointers) if letter[jump[start]] == 0)
            nodes = np.array([start])
            for jump in reversed(pointers[:needed + 1]):
                nodes = np.stack([nodes, jump[nodes]], axis=1).ravel()
            nodes = nodes[letter[nodes] > 0]
            paths[of_start] = list(zip((nodes // 4 - start // 4).tolist(), letter[nodes].tolist(), (nodes % 4).tolist()))
    return [paths[r] for r in rank[starts].tolist()]


def _changes(edits: list[tuple[int, int, int]], first_row: int) -> list[dict]:
    """All edits but K: new roles and deletions have slot 0, inserts before a turn have slots below."""
    return [{"row_id": first_row + turn, "slot": at - len(edits) if letter == 2 else 0,
             "role": None if letter == 1 else ROLES[CHOSEN[state]]}
            for at, (turn, letter, state) in enumerate(edits) if letter != 3]


def _counts(kinds: str) -> dict[str, int]:
    values = np.array([int(kind, 16) for kind in kinds])
    pairs = values[:-1] // 4 * 4 + values[1:] // 4
    legal = [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")]
    return {"blank": int((values % 4 == BLANK).sum()), "duplicate": int((values % 4 == REPEATED).sum()),
            "truncated": int((values % 4 == CUT_OFF).sum()), "illegal": int((~np.isin(pairs, legal)).sum())}


def _text(edits: list[tuple[int, int, int]]) -> str:
    return "".join(LETTERS[letter] for _, letter, _ in edits)


def repair(conversations: list[tuple[int, str]]) -> list[dict]:
    """Summaries of conversations given as ``(number of the first row, one hexadecimal digit per turn)``.

    A digit is four times the initial's place in ``INITIALS`` plus the fault.
    """
    results: list[dict] = []
    short = []
    for first_row, kinds in conversations:
        result = _counts(kinds)
        results.append(result)
        if len(kinds) <= PIECE:
            costs, total, layers = _costs_before(kinds, END)
            result["cost"] = total + costs[START]
            short.append((result, first_row, layers))
            continue
        cuts = range(0, len(kinds), PIECE)
        costs, total, after = END, 0, {}
        for cut in reversed(cuts):
            after[cut] = costs
            costs, more, _ = _costs_before(kinds[cut:cut + PIECE], costs)
            total += more
        state, audit, changes = START, [], []
        for cut in cuts:
            layers = _costs_before(kinds[cut:cut + PIECE], after[cut])[2]
            edits = _edits([(layers, state, cut == cuts[-1])])[0]
            audit.append(_text(edits))
            changes += _changes(edits, first_row + cut)
            turn, letter, before = edits[-1]
            state = layers[turn][3][before] - 4 if turn < len(layers) else state
        result |= {"cost": total + costs[START], "audit": "".join(audit), "changes": changes}
    if short:
        for (result, first_row, _), edits in zip(short, _edits([(layers, START, True) for *_, layers in short])):
            result |= {"audit": _text(edits), "changes": _changes(edits, first_row)}
    return results


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks come ordered by conversation and row; a conversation may reach over several batches."""
    waiting, size, kind_of_id = [], 0, pa.null()

    def finished() -> pa.RecordBatch:
        results = repair([(row, "".join(kinds)) for _, row, kinds in waiting])
        change = pa.list_(pa.struct([("row_id", pa.int64()), ("slot", pa.int32()), ("role", pa.string())]))
        columns = {name: pa.array([r[name] for r in results], pa.int64()) for name in ("cost", "blank", "duplicate", "truncated", "illegal")}
        columns |= {"audit": pa.array([r["audit"] for r in results], pa.string()), "changes": pa.array([r["changes"] for r in results], change)}
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([conv for conv, *_ in waiting], kind_of_id)} | columns)

    for batch in batches:
        kind_of_id = batch.schema.field("conv_id").type
        for conv, row, kinds in zip(*(batch[name].to_pylist() for name in ("conv_id", "row_id", "kinds"))):
            if waiting and waiting[-1][0] == conv:
                waiting[-1][2].append(kinds)
            else:
                if size >= PIECE:
                    yield finished()
                    waiting, size = [], 0
                waiting.append((conv, row, [kinds]))
            size += len(kinds)
    if waiting:
        yield finished()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, row_id, kind)``: turns in order, with the digit that ``repair`` reads."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = dense_row_ids(rows, [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    first = ordered.groupBy("conv_id", content.alias("content")).agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("is_first"))
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(end == "", BLANK).when(F.col("is_first").isNull(), REPEATED)
              .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return stored(ordered.join(first, "row_id", "left").select("conv_id", "turn", "role", "text", "row_id", F.lower(F.hex(place * 4 + fault)).alias("kind")),
                  "numbered-turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summaries ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` and the repaired turns.

    Rows of ``turns(conv_id, turn, role, text)`` are taken by turn, nulls first, and by role and text within one turn.
    A turn's first fault counts: blank (only white space), duplicate (role and text came before), truncated (the last
    character is not ``.``, ``!`` or ``?``). ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours other than system-user, user-assistant and assistant-user. ``audit`` lists the
    cheapest edits, the ASCII-least of equally cheap ones. Only the initial of a role counts; empty and unknown
    roles are never kept.

    The second table has ``(conv_id, row_id, slot, role, text)``; its order is that of row and slot. Null roles and
    texts are empty, rows without ``conv_id`` are one conversation, and other columns are ignored. No rows give two
    empty tables.
    """
    rows = numbered_turns(turns)
    chunks = (rows.groupBy("conv_id", F.floor(F.col("row_id") / CHUNK).alias("chunk"))
                  .agg(F.array_sort(F.collect_list(F.struct("row_id", "kind"))).alias("row"))
                  .select("conv_id", F.col("row")[0]["row_id"].alias("row_id"), F.array_join("row.kind", "").alias("kinds")))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    repaired = stored(chunks.repartition("conv_id").sortWithinPartitions("conv_id", "row_id")
                            .mapInArrow(_repair_batches, f"conv_id {id_type}, {SUMMARY}"), "repairs")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy(F.col("conv_id").alias("_conv")).agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))
    summaries = repaired.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    changes = repaired.select("conv_id", F.explode("changes").alias("c")).select("conv_id", "c.*")
    edited = changes.filter("slot = 0").select("row_id", F.col("role").alias("new_role"), F.lit(True).alias("changed"))
    stay = (rows.join(edited, "row_id", "left").filter("changed is null or new_role is not null")
                .select("conv_id", "row_id", F.lit(0).alias("slot"), F.coalesce("new_role", "role").alias("role"), "text"))
    inserted = changes.filter("slot < 0").select("conv_id", "row_id", "slot", "role", F.lit("").alias("text"))
    return summaries, stay.union(inserted)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None

    def result(conv, digest, type_of_id) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], type_of_id), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    type_of_id = pa.null()
    for batch in batches:
        type_of_id = batch.schema.field("conv_id").type
        for conv, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if digest is None or conv != current:
                if digest is not None:
                    yield result(current, digest, type_of_id)
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if digest is not None:
        yield result(current, digest, type_of_id)


def turn_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's repaired turns: ``role:text``, joined by line feeds.

    A digest reads its text in order, so one task reads a conversation, row by row.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "row_id", "slot").select("conv_id", "role", "text")
    return ordered.mapInArrow(_digest_batches, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
