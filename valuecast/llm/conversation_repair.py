"""Cheapest edits that turn a damaged chat log into a well-formed conversation.

Well-formed means: an optional system turn, then user and assistant in turns, ending with the
assistant; or nothing at all. Edits are chosen by dynamic programming over the place in the
pattern (nothing yet, after system, after user, after assistant). Costs run backward and
are kept only at checkpoints, about the square root of the number of rows apart; the blocks
between them are recomputed while walking forward, when the edits are written down.
Blocks of one conversation are worked on in different tasks, so a conversation may hold any
share of all rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored

DELETE, CHANGE = 4, 3  # Change: rewrite a role, insert a turn, or keep a truncated text.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = (USER, USER, ASSISTANT, USER)  # the role that may always follow each state
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
AT_END = [0, 2 * CHANGE, CHANGE, 0]
NEVER = 1 << 60
WHITE = " \t\n\v\f\r"

# A row is 3 * role + fault. Role 0 fits nowhere; fault 1 is a truncated text, 2 a row that must go.
GONE = 2


def with_inserts(costs: list[int]) -> list[int]:
    """Costs when turns may be inserted first."""
    user, assistant = min(costs[USER], CHANGE + costs[ASSISTANT]), min(costs[ASSISTANT], CHANGE + costs[USER])
    return [min(costs[START], CHANGE + user), min(costs[SYSTEM], CHANGE + user), user, assistant]


def before(row: int, after: list[int]) -> list[int]:
    """Cost of the rest in every state before a row, from that after it."""
    role, fault = divmod(row, 3)
    costs = [DELETE + cost for cost in after]
    if fault != GONE:
        for state, wanted in enumerate(WANTED):
            costs[state] = min(costs[state], after[wanted] + CHANGE * (fault + (role != wanted)))
        if role == SYSTEM:
            costs[START] = min(costs[START], after[SYSTEM] + CHANGE * fault)
    return with_inserts(costs)


def transfer(rows: list[int]) -> list[list[int]]:
    """Cheapest way through a block, for every state after it and (inner lists) before it."""
    found = []
    for end in range(4):
        costs = [0 if state == end else NEVER for state in range(4)]
        for row in reversed(rows):
            costs = before(row, costs)
        found.append([min(cost, NEVER) for cost in costs])
    return found


def walk(rows: list[int], end: list[int]) -> tuple[list[int], list[str], list[int]]:
    """For every state before a block: cost of the rest, the edits in order and the state after it.

    ``end`` has the cost of what follows the block. Of equally cheap edits the ASCII-least are
    taken: D (delete), I (insert), K (keep), R (rewrite the role). A kept system turn is S here.
    """
    costs = [end]
    for row in reversed(rows):
        costs.append(before(row, costs[-1]))
    costs.reverse()
    scripts, exits = [], []
    for state in range(4):
        script = []
        for i, row in enumerate(rows):
            role, fault = divmod(row, 3)
            while True:
                left = costs[i][state]
                if left == DELETE + costs[i + 1][state]:
                    script.append("D")
                elif left == CHANGE + costs[i][WANTED[state]]:
                    script.append("I")
                    state = WANTED[state]
                    continue
                elif role == SYSTEM and state == START and left == costs[i + 1][SYSTEM] + CHANGE * fault:
                    script.append("S")
                    state = SYSTEM
                else:
                    script.append("K" if role == WANTED[state] else "R")
                    state = WANTED[state]
                break
        scripts.append("".join(script))
        exits.append(state)
    return costs[0], scripts, exits


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _udf(function: Callable, returns: str, *columns: str) -> Column:
    """A column of plain Python values; each call deals with a whole block or conversation."""
    return F.udf(function, returns, useArrow=True)(*columns)


_ENDS = "array<struct<first:long,end:array<long>>>"
_WALKED = "struct<costs:array<long>,scripts:array<string>,exits:array<int>>"
_CHOSEN = ("struct<gaps:long,illegal:long,cost:long,audit:string,"
           "blocks:array<struct<first:long,place:long,state:int,script:string>>>")
_EDITS = "array<struct<place:long,at:long,edit:string,role:string>>"


def _ends(blocks) -> list[dict]:
    """Checkpoints: the cost of everything after each block of a conversation."""
    end, found = AT_END, []
    for block in reversed(blocks):
        found.append({"first": block["first"], "end": end})
        end = [min(way[state] + cost for way, cost in zip(block["ways"], end)) for state in range(4)]
    return found


def _choose(blocks) -> dict:
    """Follow the cheapest edits from block to block, and count what lies across their borders."""
    state, place, chosen = START, 0, []
    turns, least, most, illegal, role = 0, None, None, 0, None
    for block in blocks:
        script = block["walked"]["scripts"][state]
        chosen.append({"first": block["first"], "place": place, "state": state, "script": script})
        state, place = block["walked"]["exits"][state], place + len(script)
        if block["least"] is not None:
            turns += block["turns"] - (most == block["least"])
            least, most = block["least"] if least is None else least, block["most"]
        roles = block["roles"]
        illegal += sum(pair not in LEGAL for pair in zip(roles, roles[1:]))
        illegal += role is not None and (role, roles[0]) not in LEGAL
        role = roles[-1]
    chosen[-1]["script"] += "I" * (AT_END[state] // CHANGE)
    return {
        "gaps": most - least + 1 - turns if turns else 0, "illegal": illegal, "cost": blocks[0]["walked"]["costs"][START],
        "audit": "".join(c["script"] for c in chosen).replace("S", "K"), "blocks": chosen,
    }


def _edits(first: int, place: int, state: int, script: str) -> list[dict]:
    """What each edit of a block does to which row; the rows of a block are numbered in order."""
    names, found, at = {USER: "user", ASSISTANT: "assistant"}, [], first
    for i, edit in enumerate(script):
        if edit != "D":
            state = SYSTEM if edit == "S" else WANTED[state]
            found.append({"place": place + i, "at": at if edit != "I" else None, "edit": edit.replace("S", "K"),
                          "role": names[state] if edit in "IR" else None})
        at += edit != "I"
    return found


def repair_conversations(df: DataFrame, block_rows: int = 256) -> Repair:
    """Repair chat logs with columns conv_id, turn, role and text; other columns are left out.

    Rows are taken by turn, null first, then by role and text. A row's first fault counts:
    blank (no text but white space), duplicate (role and text stood earlier in the
    conversation) or truncated (the text does not end with ``.``, ``!`` or ``?``). Blank and
    duplicate rows are always deleted. Roles are known by their first letter.

    ``report``: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours that may not follow each other), cost and
    audit, the edits' initials. ``turns``: conv_id, place, edit, turn, role and text of the
    repaired conversations, in the order of ``place``; inserted turns have an empty text and no
    turn number. Null roles and texts count as empty. Rows without conv_id form one
    conversation. A conversation of which nothing is left has a report but no turns.
    """
    order = ["conv_id", "turn", "role", "text", "copy"]
    # Equal rows are told apart by their place in the input, so that even they can be split over tasks.
    rows = df.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
                     .withColumn("at", F.monotonically_increasing_id()))

    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    # Two hashes stand for conversation, role and text.
    same = {"h1": F.xxhash64("conv_id", "role", "text"), "h2": F.xxhash64(F.lit("again"), "text", "role", "conv_id")}
    seen = stored(ordered.select("conv_id", "turn", "at", role.alias("role"), (trimmed == "").alias("blank"),
                                 (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"), *[c.alias(n) for n, c in same.items()]))
    repeated = stored(seen.groupBy("h1", "h2").agg(F.min("at").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    duplicate = ~F.col("blank") & F.coalesce(F.col("at") > F.col("original"), F.lit(False))
    judged = seen.join(repeated, ["h1", "h2"], "left").withColumn("duplicate", duplicate).withColumn(
        "truncated", F.col("cut") & ~F.col("blank") & ~F.col("duplicate"))
    fault = F.when(F.col("blank") | F.col("duplicate"), GONE).otherwise(F.col("truncated").cast("int"))

    longest = seen.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    width = max(math.isqrt(longest), block_rows)
    count = lambda flag: F.count_if(F.col(flag)).alias(flag)
    blocks = judged.groupBy("conv_id", F.floor(F.col("at") / width).alias("block")).agg(
        F.min("at").alias("first"), F.sort_array(F.collect_list(F.struct("at", (F.col("role") * 3 + fault).alias("row")))).alias("rows"),
        F.min("turn").alias("least"), F.max("turn").alias("most"), F.size(F.collect_set("turn")).alias("turns"),
        count("blank"), count("duplicate"), count("truncated"),
    ).withColumn("rows", F.col("rows.row"))
    blocks = stored(blocks.withColumn("ways", _udf(transfer, "array<array<long>>", "rows")))

    in_order = lambda *columns: F.sort_array(F.collect_list(F.struct("first", *columns)))
    ends = blocks.groupBy("conv_id").agg(in_order("ways").alias("all")).select(F.inline(_udf(_ends, _ENDS, "all")))
    walked = blocks.join(ends, "first").withColumn(
        "walked", _udf(lambda rows, end: dict(zip(("costs", "scripts", "exits"), walk(rows, end))), _WALKED, "rows", "end")
    ).withColumn("roles", F.transform("rows", lambda row: F.floor(row / 3).cast("int")))
    chosen = stored(walked.groupBy("conv_id").agg(
        F.sum("blank").alias("blank"), F.sum("duplicate").alias("duplicate"), F.sum("truncated").alias("truncated"),
        in_order("walked", "least", "most", "turns", "roles").alias("all"),
    ).withColumn("chosen", _udf(_choose, _CHOSEN, "all")).drop("all"))

    edits = stored(chosen.select("conv_id", F.explode("chosen.blocks").alias("b")).select(
        "conv_id", F.inline(_udf(_edits, _EDITS, "b.first", "b.place", "b.state", "b.script"))))
    kept = edits.where("at IS NOT NULL").withColumnRenamed("role", "new_role").join(ordered.drop("conv_id"), "at").select(
        "conv_id", "place", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edits.where("at IS NULL").select(
        "conv_id", "place", "edit", F.lit(None).cast("long").alias("turn"), "role", F.lit("").alias("text"))
    report = chosen.select("conv_id", "chosen.gaps", "blank", "duplicate", "truncated", "chosen.illegal", "chosen.cost", "chosen.audit")
    return Repair(report, kept.unionAll(inserted))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines in the order of ``place``: conv_id and sha256.

    A digest reads its text from first to last, so one task reads a conversation; it holds one
    batch of turns at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
