"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn, or has no turns.
The cheapest edits that make a conversation sound are found with a weighted grammar in Chomsky normal form, parsed
over spans of turns as in the CYK algorithm. A nonterminal ``(p, q)`` covers a span that leads from state p of a
conversation to state q, and its rules are ``(p, q) -> (p, r) (r, q)``. A cell holds, for each nonterminal, the least
(cost, audit): the audit has the initials of the edits in order, and equal costs go to the least audit.

The chart is filled bottom-up by span length: 1, 2, 4 and so on. Nonterminals name both of their states, so every
way to split a span gives the same best parse, and one split is enough. Insertions belong to the cells of single
turns, closed on both sides, so no longer span needs rules for them.

Long conversations are cut into blocks of turns. Blocks are parsed apart from each other and only their cells meet,
so the turns of one conversation may lie on many executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import stored
from alertlake.llm.text import column
from alertlake.operators.ranking import rank_rows

WHITE = " \t\n\x0b\x0c\r"

# Turns parsed together; longer conversations take several blocks.
BLOCK = 512

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
NEVER = (1 << 60, "")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REACH = {START: (START, SYSTEM, USER, ASSISTANT), SYSTEM: (SYSTEM, USER, ASSISTANT), USER: (USER, ASSISTANT), ASSISTANT: (USER, ASSISTANT)}
RULES = {(p, q): [((p, r), (r, q)) for r in REACH[p] if q in REACH[r]] for p in REACH for q in REACH[p]}
ENDS = (START, ASSISTANT)

# Codes of turns: place of the role's initial here, plus 4 if the text is cut off, or plus 8 if the turn must go.
INITIALS = "sua"
LEGAL_NEIGHBOURS = {(0, 1), (1, 2), (2, 1)}


def join_cells(left: dict, right: dict) -> dict:
    """The cell of two neighbouring spans: for each nonterminal the best of its rules."""
    cell = {}
    for pair, rules in RULES.items():
        best = NEVER
        for a, b in rules:
            cost = left[a][0] + right[b][0]
            if cost <= best[0]:
                best = min(best, (cost, left[a][1] + right[b][1]))
        cell[pair] = best
    return cell


def _cell(found: dict) -> dict:
    return {pair: found.get(pair, NEVER) for pair in RULES}


def _turn_cells() -> list[dict]:
    """The cell of a single turn for each code, closed under insertions before and after it."""
    added = {(p, p): (0, "") for p in REACH} | {(p, q): (INSERT_COST, "I") for (p, c), q in STEPS.items() if c != "s"}
    added = join_cells(_cell(added), _cell(added))
    cells = []
    for code in range(12):
        found = {(p, p): (DELETE_COST, "D") for p in REACH}
        extra = TRUNCATED_COST * (code // 4 == 1)
        for (p, c), q in STEPS.items() if code < 8 else ():
            if code % 4 < 3 and c == INITIALS[code % 4]:
                found[p, q] = (extra, "K")
            elif c != "s":
                found[p, q] = (REROLE_COST + extra, "R")
        cells.append(join_cells(join_cells(added, _cell(found)), added))
    return cells


TURN_CELLS = _turn_cells()


def parse(codes: list[int]) -> dict:
    """The cell of a whole span of turns, built from spans of 1, 2, 4, ... turns."""
    cells = [TURN_CELLS[c] for c in codes]
    while len(cells) > 1:
        cells = [join_cells(*cells[i: i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def inspect_turns(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn with its place in its conversation (from 1) and its first fault; written to shared storage.

    Turns are ordered by their number, nulls first, then by role and text. A null role or text counts as one space, and
    a null conversation id is an id like any other. Faults: ``blank`` (only white space), ``duplicate`` (role and text
    seen earlier in the conversation), ``truncated`` (the last character that isn't white space is none of ``.!?``).
    """
    key = column(conversation)
    rows = turns.select(
        key.isNull().alias("no_id"), F.coalesce(key.cast("string"), F.lit("")).alias("id"), column(turn).alias("turn"),
        *[F.coalesce(column(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))],
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ranked = stored(rank_rows(rows, ["no_id", "id"], order, "place").withColumn("said", F.md5("text")), "turns")
    # One row per place, so a turn repeated very often stays spread over the tasks.
    firsts = ranked.groupBy("no_id", "id", "role", "said").agg(F.min("place").alias("place"))
    known = ranked.join(firsts.select("no_id", "id", "place", F.lit(True).alias("first")), ["no_id", "id", "place"], "left")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    shift = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    return stored(
        known.withColumn("fault", fault).select(
            "no_id", "id", "place", F.floor((F.col("place") - 1) / BLOCK).alias("block"), "turn", "role", "text", "fault",
            (kind + shift).alias("code"),
        ),
        "turns",
    )


def find_edits(inspected: DataFrame) -> DataFrame:
    """The cheapest edits of each block of turns: no_id, id, block, state, audit, before, illegal and cost.

    ``state`` is the state of the conversation before the block, ``before`` the number of edits in earlier blocks.
    ``illegal`` counts neighbours whose roles don't follow each other; it and ``cost`` count towards the conversation.
    """
    turns = inspected.select("no_id", "id", "block", "place", "code").repartition("no_id", "id", "block")
    cells = turns.sortWithinPartitions("no_id", "id", "block", "place").mapInArrow(
        _parse_blocks, "no_id boolean, id string, block long, first int, last int, illegal long, costs array<long>, audits array<string>"
    )
    met = cells.repartition("no_id", "id").sortWithinPartitions("no_id", "id", "block")
    return stored(met.mapInArrow(
        _choose_parse, "no_id boolean, id string, block long, state int, audit string, before long, illegal long, cost long"
    ), "edits")


def summarize(inspected: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per conversation: conversation (its id as text), turns, gaps, faults, illegal neighbours, cost and audit."""
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = inspected.groupBy("no_id", "id").agg(
        F.count(F.lit(1)).alias("turns"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *count.values()
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "audit")))
    whole = edits.groupBy("no_id", "id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(parts["audit"], "").alias("audit")
    )
    return faults.join(whole, ["no_id", "id"]).select(
        F.when(~F.col("no_id"), F.col("id")).alias("conversation"), "turns", "gaps", *count, "illegal", "cost", "audit"
    )


def repaired_turns(inspected: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conversation, step, turn, role and text.

    ``step`` is the place of the turn's edit in the audit and gives the order. Inserted turns have an empty text and no
    number. Conversations repaired to nothing have no rows.
    """
    plan = edits.select("no_id", "id", "block", "state", "audit", "before")
    turns = inspected.select("no_id", "id", "block", "place", "turn", "role", "text", "code").join(plan, ["no_id", "id", "block"])
    fields = "no_id boolean, id string, step long, turn long, role string, text string"
    # The join may deal a large block over several tasks. Dealing by another key than the join's brings it together again.
    done = turns.withColumn("turn", F.col("turn").cast("long")).repartition(F.xxhash64("no_id", "id", "block"))
    done = done.sortWithinPartitions("no_id", "id", "block", "place").mapInArrow(_apply_edits, fields)
    return done.select(F.when(~F.col("no_id"), F.col("id")).alias("conversation"), "step", "turn", "role", "text")


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """The sorted rows as lists of rows that are equal in ``keys``."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and any(row[k] != held[0][k] for k in keys):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _illegal(codes: list[int]) -> int:
    kinds = [c % 4 for c in codes]
    return sum(pair not in LEGAL_NEIGHBOURS for pair in zip(kinds, kinds[1:]))


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def cells():
        for run in _runs(batches, ["no_id", "id", "block"]):
            codes = [r["code"] for r in run]
            cell = parse(codes)
            yield {k: run[0][k] for k in ("no_id", "id", "block")} | {
                "first": codes[0], "last": codes[-1], "illegal": _illegal(codes),
                "costs": [cell[x][0] for x in RULES], "audits": [cell[x][1] for x in RULES],
            }

    yield from _in_batches(cells(), pa.schema([
        ("no_id", pa.bool_()), ("id", pa.string()), ("block", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
        ("illegal", pa.int64()), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string())),
    ]))


def _choose_parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the cells of each conversation's blocks and walk the best parse back to one audit per block."""

    def chosen():
        for run in _runs(batches, ["no_id", "id"]):
            cells = [dict(zip(RULES, zip(r["costs"], r["audits"]))) for r in run]
            # Best parses of all blocks so far that lead from the start to each state, and the states they pass.
            best = {q: (*cells[0][START, q], (START, q)) for q in REACH[START]}
            for cell in cells[1:]:
                best = {q: min(
                    (best[p][0] + cell[p, q][0], best[p][1] + cell[p, q][1], (*best[p][2], q)) for p in best if q in REACH[p]
                ) for q in REACH[START]}
            states = min(best[q] for q in ENDS)[2]
            before = 0
            for k, (row, cell) in enumerate(zip(run, cells)):
                cost, audit = cell[states[k], states[k + 1]]
                seam = _illegal([run[k - 1]["last"], row["first"]]) if k else 0
                yield {n: row[n] for n in ("no_id", "id", "block")} | {
                    "state": states[k], "audit": audit, "before": before, "illegal": row["illegal"] + seam, "cost": cost
                }
                before += len(audit)

    yield from _in_batches(chosen(), pa.schema([
        ("no_id", pa.bool_()), ("id", pa.string()), ("block", pa.int64()), ("state", pa.int32()), ("audit", pa.string()),
        ("before", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
    ]))


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edited():
        for run in _runs(batches, ["no_id", "id", "block"]):
            state, turns = run[0]["state"], iter(run)
            for step, edit in enumerate(run[0]["audit"], run[0]["before"] + 1):
                due = "assistant" if state == USER else "user"
                turn = {"turn": None, "role": due, "text": ""} if edit == "I" else next(turns)
                if edit == "D":
                    continue
                role = turn["role"] if edit == "K" else due
                state = STEPS[state, role[0]]
                yield {"no_id": run[0]["no_id"], "id": run[0]["id"], "step": step, "turn": turn["turn"], "role": role, "text": turn["text"]}

    yield from _in_batches(edited(), pa.schema([
        ("no_id", pa.bool_()), ("id", pa.string()), ("step", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
    ]))
