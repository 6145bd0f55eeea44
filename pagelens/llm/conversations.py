"""Repair of conversations whose turns got lost, repeated, cut off or mixed up.

A repaired conversation has an optional system turn and then user and assistant turns
in alternation, ending with the assistant. Each edit has a price:

    K  keep a turn                                   0
    R  give a turn the role user or assistant        2
    D  delete a turn                                 3
    I  insert an empty user or assistant turn        2
    keeping a turn that breaks off, with any role    1 more

Blank turns and repeats must be deleted. Edits lead through a lattice of places:
how many turns are done, and the role that the repaired conversation ends in so far.
The cheapest way is searched from both ends at once. Long conversations are cut into
segments, each searched by a task of its own for all roles that it may begin and end
with; what is put together at the end is a few letters per turn, never texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.lines import WHITE_SPACE
from pagelens.operators.common import rank_within
from pagelens.session import materialize, run_dir

# Roles by their initials, and S for the start. What may follow each:
FOLLOWS = {"S": "su", "s": "u", "u": "a", "a": "u"}
# What a whole conversation may end in; the start, if nothing is left.
ENDS = "Sa"

# A turn as two letters: its role's initial, or "-" if no turn may have it, and its fault.
FINE, BLANK, DUPLICATE, TRUNCATED = ".bdt"

Way = tuple[int, str]
Edits = dict[str, list[tuple[int, str, str]]]


@lru_cache
def edits(turn: str) -> tuple[Edits, Edits]:
    """The edits that take in a turn, or insert one if ``turn`` is empty: price, letter
    and the role they lead to, by the role they start from; and the other way round."""
    ahead: Edits = {role: [] for role in FOLLOWS}
    back: Edits = {role: [] for role in FOLLOWS}
    for role, allowed in FOLLOWS.items():
        if not turn:
            own = [(2, "I", allowed[-1])]
        else:
            own = [(3, "D", role)]
            if turn[1] in FINE + TRUNCATED:
                more = int(turn[1] == TRUNCATED)
                own += [(2 + more, "R", allowed[-1])]
                own += [(more, "K", turn[0])] if turn[0] in allowed else []
        ahead[role] = own
        for price, letter, to in own:
            back[to].append((price, letter, role))
    return ahead, back


def cheapest(turns: list[str], start: str, ends: str) -> Way | None:
    """The cheapest edits that lead from role ``start`` through all ``turns`` to one of
    ``ends``: price and letters. Of equally cheap ones the first in ASCII order.

    Dijkstra's algorithm runs from both sides. It goes on until no way can be as cheap
    as the best one found, so that all equally cheap ones have met. A step without a
    price always takes in a turn, so of places with equal price those with fewer turns
    behind them come first; what is known of a place is then final.
    """
    known: tuple[dict, dict] = ({(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends})
    heaps = [[(0, 0, start)], sorted((0, 0, end) for end in ends)]
    final: tuple[set, set] = (set(), set())
    best = float("inf")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        _, behind, role = heapq.heappop(heaps[side])
        at = len(turns) - behind if side else behind
        if (at, role) in final[side]:
            continue
        final[side].add((at, role))
        price, letters = known[side][at, role]
        steps = [(0, e) for e in edits("")[side][role]]
        if behind < len(turns):
            steps += [(1, e) for e in edits(turns[at - side])[side][role]]
        for taken, (more, letter, to) in steps:
            place = (at - taken if side else at + taken, to)
            way = (price + more, letter + letters if side else letters + letter)
            if way < known[side].get(place, (float("inf"), "")):
                known[side][place] = way
                heapq.heappush(heaps[side], (way[0], behind + taken, to))
                if place in known[1 - side]:
                    best = min(best, way[0] + known[1 - side][place][0])
    met = known[0].keys() & known[1].keys()
    return min(((known[0][p][0] + known[1][p][0], known[0][p][1] + known[1][p][1]) for p in met), default=None)


def _searched(segments: DataFrame, size: int) -> DataFrame:
    """Each segment with the cheapest ways through it, by the roles at both ends."""
    kind = pa.list_(pa.struct({"start": pa.string(), "end": pa.string(), "price": pa.int64(), "letters": pa.string()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = []
            for segment, turns in zip(batch["segment"].to_pylist(), batch["turns"].to_pylist()):
                # A short segment is the last one: all that matters is its best end.
                ends = list(FOLLOWS) if len(turns) == size else [ENDS]
                found = [(start, end[-1], cheapest(turns, start, end)) for start in (FOLLOWS if segment else "S") for end in ends]
                ways.append([{"start": s, "end": e, "price": w[0], "letters": w[1]} for s, e, w in found if w])
            yield batch.append_column("ways", pa.array(ways, kind))

    fields = "conversation string, segment bigint, turns array<string>"
    return segments.mapInArrow(run, f"{fields}, ways array<struct<start string, end string, price bigint, letters string>>")


def _audited(searched: DataFrame) -> DataFrame:
    """One row per conversation: faults, and the cheapest edits through all segments."""
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def audit(turns: list[str], ways: dict[str, Way]) -> dict[str, int | str]:
        roles, faults = [t[0] for t in turns], [t[1] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, letters = min(way for end, way in ways.items() if end in ENDS)
        counts = (*map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost)
        return dict(zip(names, counts)) | {"audit": letters}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conversation", pa.string()), *[(n, pa.int64()) for n in names], ("audit", pa.string())])
        current, turns, ways = None, [], {}
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conversation"] != current:
                    done += [{"conversation": current} | audit(turns, ways)] if turns else []
                    current, turns, ways = row["conversation"], [], {"S": (0, "")}
                turns += row["turns"]
                longer: dict[str, Way] = {}
                for way in row["ways"]:
                    if way["start"] in ways:
                        price, letters = ways[way["start"]]
                        whole = (price + way["price"], letters + way["letters"])
                        longer[way["end"]] = min(whole, longer.get(way["end"], whole))
                ways = longer
            yield pa.RecordBatch.from_pylist(done, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([{"conversation": current} | audit(turns, ways)], schema)

    ordered = searched.repartition("conversation").sortWithinPartitions("conversation", "segment")
    return ordered.mapInArrow(run, f"conversation string, {', '.join(f'{n} bigint' for n in names)}, audit string")


def _steps(audits: DataFrame) -> DataFrame:
    """(conversation, at, edit, role, place): the turns of the repaired conversations.
    ``role`` is new, for edits other than K; ``place`` is the turn's old place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conversation, audit in zip(batch["conversation"].to_pylist(), batch["audit"].to_pylist()):
                letters = np.array(list(audit), "U1")
                stays = letters != "D"
                place = np.cumsum(letters != "I") - 1
                at = np.arange(stays.sum())
                # With a system turn first, the number of turns is odd.
                role = np.where((at - len(at)) % 2 == 0, "user", "assistant")
                place = pa.array(place[stays], mask=letters[stays] == "I")
                columns = [pa.array([conversation] * len(at), pa.string()), at, letters[stays], role, place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conversation", "at", "edit", "role", "place"])

    schema = "conversation string, at bigint, edit string, role string, place bigint"
    return audits.select("conversation", "audit").mapInArrow(run, schema)


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation, from 0, and their fault."""
    name = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = rank_within(turns.select(name.alias("conversation"), "turn", *texts), ["conversation"], ["turn", "role", "text"], "place")
    rows = rows.withColumn("place", F.col("place") - 1)
    content = F.sha2(F.to_json(F.struct("role", "text")), 256)
    first = rows.groupBy("conversation", content).agg(F.min("place").alias("place"))
    first = first.select("conversation", "place", F.lit(True).alias("first"))
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
    fault = fault.when(~last.isin(*".!?"), TRUNCATED).otherwise(FINE)
    return rows.join(first, ["conversation", "place"], "left").withColumn("fault", fault).drop("first")


def repair(turns: DataFrame, segment: int = 256) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation, and apply it.

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of their
    numbers, those without one first and equal ones by role and text. A turn counts with
    its first fault: *blank*, *duplicate* (role and text came before) or *truncated* (its
    last character ends no sentence). Returns two tables:

    - per conversation: conv_id, gaps (numbers missing between the first and the last
      turn), blank, duplicate, truncated, illegal (neighbours whose roles can't follow
      each other), cost, and audit, the letters of the edits in order;
    - the repaired turns: conv_id, at (from 0), edit, role and text.

    Null roles and texts count as empty. Rows without a conv_id are one conversation.
    Conversations are searched ``segment`` turns at a time, with the same result.
    """
    folder = run_dir(turns.sparkSession, "conversations")
    numbered = materialize(_numbered(turns), f"{folder}/turns")
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("-"), "fault").alias("letters")
    segments = numbered.groupBy("conversation", F.floor(F.col("place") / segment).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("place", letters)))["letters"].alias("turns")
    )
    audits = materialize(_audited(_searched(segments, segment)), f"{folder}/audits")

    conv_id = F.when(F.col("conversation") != "", F.expr("substring(conversation, 2)")).cast(turns.schema["conv_id"].dataType)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    numbers = numbered.select("conversation", "turn").distinct().groupBy("conversation").agg(gaps)
    found = numbers.join(audits, "conversation").select(conv_id.alias("conv_id"), "*").drop("conversation")

    old = numbered.select("conversation", "place", F.col("role").alias("old_role"), "text")
    role = F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.col("role"))
    repaired = _steps(audits).join(old, ["conversation", "place"], "left").select(
        conv_id.alias("conv_id"), "at", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return found, repaired
