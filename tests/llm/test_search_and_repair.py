"""Conversation repair, periodic runs and exact top-k search against plain versions. All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from valuecast.llm import bit_slices, conversation_repair, periodic_runs

WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and result for faults and roles of one conversation, by keeping the best script for every place and state."""
    best = {(0, ""): (0, "", [])}
    for i in range(len(rows) + 1):
        for _ in range(3):  # a chain of inserts
            for state in list(WANTED):
                if (i, state) in best:
                    cost, audit, out = best[i, state]
                    new = WANTED[state]
                    found = (cost + 3, audit + "I", out + [({"u": "user", "a": "assistant"}[new], "")])
                    best[i, new] = min(best.get((i, new), found), found)
        if i == len(rows):
            break
        role, text, fault = rows[i]
        for state in list(WANTED):
            if (i, state) not in best:
                continue
            cost, audit, out = best[i, state]
            ways = [(state, (cost + 4, audit + "D", out))]
            if fault in ("", "truncated"):
                more, new = 3 * (fault != ""), WANTED[state]
                ways.append((new, (cost + 3 + more, audit + "R", out + [({"u": "user", "a": "assistant"}[new], text)])))
                if role[:1] == new or (role[:1], state) == ("s", ""):
                    ways.append((role[:1], (cost + more, audit + "K", out + [(role, text)])))
            for new, found in ways:
                best[i + 1, new] = min(best.get((i + 1, new), found), found)
    return min(best[len(rows), state] for state in ("", "a") if (len(rows), state) in best)


def plain_repair(turns: list[tuple]) -> dict:
    """Report and digest of one conversation of (turn, role, text)."""
    turns = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, rows, count = set(), [], defaultdict(int)
    for _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        count[fault] += 1
        rows.append((role, text, fault))
    cost, audit, out = cheapest_edits(rows)
    numbers = {t for t, *_ in turns if t is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: count[fault] for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost, "audit": audit,
        "sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None,
    }


def chats(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Hello there.", "What now?", "Cut off he", "", " \n", "Fine!\n ", None, "Yes.", "A.", "B.", "C?", "D!", "E."]
    rows = []
    for conv_id in range(150):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            role = "system" if turn == 0 and rng.random() < 0.5 else None if rng.random() < 0.03 else "tool" if rng.random() < 0.05 else role
            number = None if rng.random() < 0.05 else turn if rng.random() < 0.95 else turn + 3
            text = rng.choice(texts) if rng.random() < 0.4 else f"Point {rng.randrange(99)}."
            rows.append((conv_id, number, role, text))
    return rows + [(900, i, ("user", "assistant")[i % 2], f"Line {i % 300}.") for i in range(1200) if i % 7]


@pytest.mark.parametrize("block_rows", [4, 256])
def test_repairs_match_a_plain_search(spark, block_rows):
    rows = chats(5)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS at", "2 AS place")
    repair = conversation_repair.repair_conversations(df.repartition(5), block_rows)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.conversation_digests(repair.turns).collect()}
    by_conversation = defaultdict(list)
    for conv_id, *turn in rows:
        by_conversation[conv_id].append(tuple(turn))
    report = {r["conv_id"]: r.asDict() for r in repair.report.collect()}
    assert report.keys() == by_conversation.keys()
    for conv_id, turns in by_conversation.items():
        found = report[conv_id] | {"sha256": digests.get(conv_id)}
        assert {k: v for k, v in found.items() if k != "conv_id"} == plain_repair(turns), (conv_id, turns)


def test_repair_of_nothing(spark):
    repair = conversation_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.count() == 0 and repair.turns.count() == 0
    assert conversation_repair.conversation_digests(repair.turns).count() == 0


def plain_runs(words: list[str], min_length: int, exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start:start + length]
            if length >= max(min_length, exponent * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = [None, "", " \n\t", "once", "no " * 23, "no " * 24, "é é\tü " * 40, "a b c " * 150 + "end"]
    for _ in range(250):
        words = [f"w{rng.randrange(rng.choice([2, 5, 400]))}" for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words)), rng.randint(1, 14)
            for i in range(start + period, min(len(words), start + rng.randint(10, 90))):
                words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("min_length, exponent", [(24, 3), (9, 3), (16, 4)])
def test_periodic_runs_match_brute_force(spark, min_length, exponent):
    texts = looping_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    rows = df.select("id", periodic_runs.periodic_runs("text", min_length, exponent).alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["id"]] or "").encode().split()
        runs = plain_runs(words, min_length, exponent)
        assert [tuple(r) for r in row["found"]["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["found"]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 13)).astype(np.float32) * 0.3
    vectors[100:400] = vectors[0]  # a large group of equal vectors
    vectors[400:420] = np.round(vectors[400:420])
    rows = [(int(i) * 5, [float(x) for x in v]) for i, v in zip(rng.permutation(700), vectors)]
    odd = [(1, None), (2, [0.1] * 12 + [None]), (3, [0.1] * 12 + [float("nan")]), (4, [float("inf")] * 13), (6, [0.0] * 13),
           (7, []), (8, [0.5, 0.25]), (9, [-0.5, 1.0]), (None, [0.1] * 13), (11, [1e30] * 13)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS block").repartition(3)
    table = bit_slices.quantised(df, "vec_id", "embedding")
    ids = {i: np.clip(np.floor(np.array(v, np.float32).astype(float) * 256), -2**24, 2**24).astype(int)
           for i, v in rows + odd if i is not None and v is not None and None not in v and np.isfinite(np.array(v, np.float32)).all()}
    assert {r["vec_id"] for r in table.collect()} == ids.keys()
    asked = [i for i in ids if i % 3 == 0 or i < 12]
    index = bit_slices.build_index(table, block_rows=150)
    found = defaultdict(list)
    for r in bit_slices.top_products(index, table.where(table["vec_id"].isin(asked)), k=5, at_once=60).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for query in asked:
        best = sorted((-int(v @ ids[query]), i) for i, v in ids.items() if i != query and len(v) == len(ids[query]))[:5]
        assert found[query] == [(rank, i, -score) for rank, (score, i) in enumerate(best, 1)], query
    assert bit_slices.top_products(index, table.where("vec_id < 0")).count() == 0
    assert bit_slices.build_index(table.where("vec_id < 0")).count() == 0
