"""Repair of conversations against a plain search. All chat turns are made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagelens.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plain(turns):
    """Every way through the turns, one turn after the other; the best per last role stays."""
    turns = sorted(((n, r or "", t or "") for n, r, t in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, faults, best = set(), Counter(), {"": (0, "", ())}

    def improve(ways, to, way):
        if to not in ways or way[:2] < ways[to][:2]:
            ways[to] = way

    def inserted(ways):
        for _ in range(6):
            for last, (cost, audit, lines) in list(ways.items()):
                new = FOLLOWS[last][-1]
                improve(ways, new, (cost + 2, audit + "I", (*lines, (conversations_role(new), ""))))
        return ways

    def conversations_role(initial):
        return {"u": "user", "a": "assistant"}[initial]

    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        more, ways = int(fault == "truncated"), {}
        for last, (cost, audit, lines) in inserted(best).items():
            improve(ways, last, (cost + 3, audit + "D", lines))
            if fault in ("", "truncated"):
                new = FOLLOWS[last][-1]
                improve(ways, new, (cost + 2 + more, audit + "R", (*lines, (conversations_role(new), text))))
                if role[:1] and role[0] in FOLLOWS[last]:
                    improve(ways, role[0], (cost + more, audit + "K", (*lines, (role, text))))
        best = ways
    best = inserted(best)
    cost, audit, lines = min(best[end] for end in ("", "a") if end in best)
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), list(lines)


def _chats():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "  ", None, "Fine. \n", "漢。", "So.", "One.", "Two.", "Three."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    for conv in range(150):
        yield conv, [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
    talk = [(i, "user" if i % 2 else "assistant", f"{i}" + "." * (i % 5 > 0)) for i in range(700) if i % 31]
    yield 1000, talk
    yield None, talk[:20]


@pytest.mark.parametrize("segment", [2, 256])
def test_repair(spark, segment):
    chats = dict(_chats())
    rows = [(conv, *turn) for conv, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("place", F.lit("x"))
    found, repaired = conversations.repair(table, segment)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r["at"]):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r[0]: (tuple(r)[1:], texts.get(r[0], [])) for r in found.collect()}
    assert got == {conv: _plain(turns) for conv, turns in chats.items()}


def test_no_conversations(spark):
    found, repaired = conversations.repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert found.collect() == [] and repaired.collect() == []
