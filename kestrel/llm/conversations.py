"""Repair the turn structure of conversations at the lowest cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing. Turns can be kept (K), given another role (R),
deleted (D) or inserted without text (I). Blank and repeated turns must go, and
every truncated turn that stays costs a little.

1.  Faults of single turns are found with grouped tables. Copies of a turn are
    counted, not carried along.
2.  Turns are dealt out in order, and long conversations are cut into segments. A
    depth-first branch-and-bound search finds the cheapest edits of a segment for
    every state in which it can be entered and left.
3.  The segments' edits are chained to the cheapest ones of the conversation.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shared import stored
from kestrel.session import ship_package

SEGMENT_TURNS = 256
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What the repaired part holds so far: nothing, a system turn, or a user or an assistant turn at its end.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (EMPTY, ASSISTANT)
#: The state after the next user or assistant turn, of which only one fits.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_ORDER = ["turn", "role", "text_hash"]

#: A turn in a search: its role's first letter, or None if it must go, and the cost of leaving its text as it is.
Turn = tuple[str | None, int]


def _after_keeping(state: int, initial: str) -> int | None:
    if state == EMPTY and initial == "s":
        return SYSTEM
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else None


def suffix_bounds(turns: list[Turn]) -> tuple[list[int], list[int]]:
    """Return what the turns from each one on cost at least: once the repaired part has begun, and before.

    Turns that must go cost a deletion. In a row of equal roles, one edit mends two
    neighbours at most. Other roles need an edit each, but the first turn of all may be a system turn.
    """
    begun, before = [0], [0]
    total, run, length, system = 0, None, 0, False
    for initial, late in reversed(turns):
        if initial is None:
            total += DELETE
        else:
            total += late
            if initial in ("u", "a"):
                length = length + 1 if initial == run else 1
                total += REROLE * (length % 2 == 0)
                run = initial
            else:
                total, run = total + REROLE, None
                system |= initial == "s"
        begun.append(total)
        before.append(total - REROLE * system)
    return begun[::-1], before[::-1]


def _first_guess(turns: list[Turn], state: int, exits: Collection[int]) -> tuple[int, str]:
    """Keep what fits and give the rest another role."""
    cost, audit = 0, ""
    for initial, late in turns:
        if initial is None:
            cost, audit = cost + DELETE, audit + "D"
        elif (kept := _after_keeping(state, initial)) is not None:
            cost, audit, state = cost + late, audit + "K", kept
        else:
            cost, audit, state = cost + REROLE + late, audit + "R", NEXT[state]
    while state not in exits:
        cost, audit, state = cost + INSERT, audit + "I", NEXT[state]
    return cost, audit


def cheapest_edits(turns: list[Turn], entry: int = EMPTY, exits: Collection[int] = SOUND) -> tuple[int, str] | None:
    """Search for the cheapest edits that lead from ``entry`` to one of ``exits``; ties go to the smallest audit string.

    The stack hands out edits in the order of their letters, so of two equally
    dear ways to one node the first has the smaller audit. Each node remembers its
    cheapest way, and dearer or later ones are dropped there, as is every way that
    cannot beat the best whole one. None if no edits lead to ``exits``.
    """
    begun, before = suffix_bounds(turns)
    furthest = max(exits)
    best = _first_guess(turns, entry, exits) if furthest >= USER else None
    cheapest: dict[tuple[int, int], int] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        if state > furthest and furthest < USER:
            continue  # the start of a conversation never comes back
        if best is not None:
            least = cost + (before if state == EMPTY else begun)[i]
            if least > best[0] or (least == best[0] and audit > best[1][:len(audit)]):
                continue
        if cheapest.get((i, state), cost + 1) <= cost:
            continue
        cheapest[i, state] = cost
        if i == len(turns):
            if state in exits and (best is None or (cost, audit) < best):
                best = cost, audit
            stack.append((i, NEXT[state], cost + INSERT, audit + "I"))
            continue
        initial, late = turns[i]
        if initial is not None:
            stack.append((i + 1, NEXT[state], cost + REROLE + late, audit + "R"))
            kept = _after_keeping(state, initial)
            if kept is not None:
                stack.append((i + 1, kept, cost + late, audit + "K"))
        stack.append((i, NEXT[state], cost + INSERT, audit + "I"))
        stack.append((i + 1, state, cost + DELETE, audit + "D"))
    return best


def chain_edits(segments: Iterator[list[dict]]) -> tuple[int, str]:
    """Combine the edits of successive segments to the cheapest ones of the whole."""
    ways = {EMPTY: (0, "")}
    for plans in segments:
        longer: dict[int, tuple[int, str]] = {}
        for p in plans:
            if p["entry"] in ways:
                cost, audit = ways[p["entry"]]
                way = cost + p["cost"], audit + p["audit"]
                longer[p["exit"]] = min(way, longer.get(p["exit"], way))
        ways = longer
    return min(ways[s] for s in SOUND if s in ways)


def turn_faults(turns: DataFrame) -> DataFrame:
    """Return each distinct turn (conv_id, turn, role, text_hash) with its copies and faults: blank, truncated, repeated.

    ``repeated`` says that an earlier turn of the conversation has the same role and
    text. Where it is false, all copies but one are repeats too.
    """
    bare = F.rtrim(F.col("text"), F.lit(_SPACE))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = (rows.select("conv_id", "turn", "role", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_hash"),
                           (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
               .groupBy("conv_id", *_ORDER, "blank", "truncated").agg(F.count("*").alias("copies")))
    counted = stored(counted, "turns")
    first = counted.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("text_hash").alias("h")).agg(F.min(F.struct("turn")).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text_hash") == F.col("h"))
    return counted.join(first, same).withColumn("repeated", F.struct("turn") > F.col("first")).drop("c", "r", "h", "first")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the segments of the conversations in an ordered partition."""
    rows = (r for batch in batches for r in batch.to_pylist())
    groups = itertools.groupby(rows, key=lambda r: r["conv_id"])
    whole = False  # the first and the last conversation may go on in other partitions
    held, found = None, []
    for conversation, members in groups:
        if held:
            found += _searched(held[0], held[1], held[2] and whole)
            whole = True
        first = list(itertools.islice(members, SEGMENT_TURNS))
        cut = False
        while len(first) == SEGMENT_TURNS and (more := list(itertools.islice(members, SEGMENT_TURNS))):
            found += _searched(conversation, first, False)
            first, cut = more, True
        held = conversation, first, not cut
        if len(found) >= 1000:
            yield pa.RecordBatch.from_pylist(found, _SEGMENT)
            found = []
    if held:
        found += _searched(held[0], held[1], False)
    if found:
        yield pa.RecordBatch.from_pylist(found, _SEGMENT)


def _searched(conversation, rows: list[dict], whole: bool) -> list[dict]:
    turns: list[Turn] = []
    initials = ""
    for r in rows:
        stays = not (r["blank"] or r["repeated"])
        turns += [(r["role"][:1], TRUNCATED * r["truncated"])] * stays + [(None, 0)] * (r["copies"] - stays)
        initials += (r["role"][:1] or " ") * r["copies"]
    plans = []
    for entry in (EMPTY,) if whole else range(4):
        for exits in (SOUND,) if whole else [(s,) for s in range(4) if s >= min(entry, USER)]:
            edits = cheapest_edits(turns, entry, exits)
            if edits:
                plans.append({"entry": entry, "exit": exits[-1], "cost": edits[0], "audit": edits[1]})
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in itertools.pairwise(initials))
    return [{"conv_id": conversation, **{n: rows[0][n] for n in _ORDER}, "first": initials[0], "last": initials[-1], "illegal": illegal, "plans": plans}]


_PLAN = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_SEGMENT = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text_hash", pa.binary()), ("first", pa.string()),
                      ("last", pa.string()), ("illegal", pa.int64()), ("plans", pa.list_(_PLAN))])
_SEGMENT_SQL = ("conv_id long, turn long, role string, text_hash binary, first string, last string, illegal long, "
                "plans array<struct<entry: int, exit: int, cost: long, audit: string>>")
_EDITS = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the ordered segments of every conversation."""
    rows = (r for batch in batches for r in batch.to_pylist())
    for conversation, members in itertools.groupby(rows, key=lambda r: r["conv_id"]):
        illegal, last = 0, ""

        def plans(members=members):
            nonlocal illegal, last
            for r in members:
                illegal += r["illegal"] + (last != "" and last + r["first"] not in ("su", "ua", "au"))
                last = r["last"]
                yield r["plans"]

        cost, audit = chain_edits(plans())
        yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "illegal": illegal, "cost": cost, "audit": audit}], _EDITS)


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Return for every conversation its faults and cheapest edits.

    ``turns`` has conv_id and turn (whole numbers), role and text. Turns come in the
    order of ``turn``, nulls first; of the same ``turn``, in that of role and text hash. Null
    texts and roles count as empty, and a null conv_id is a conversation of its own.
    Other columns are ignored. Returns conv_id, gaps (numbers missing between the first and the last
    turn), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles don't follow each other), cost and audit (one letter per edit).
    """
    ship_package(turns.sparkSession)
    faults = stored(turn_faults(turns.withColumns({c: F.col(c).cast("long") for c in ("conv_id", "turn")})), "turn-faults")
    sound = ~F.col("blank")
    gone = F.when(F.col("repeated"), F.col("copies")).otherwise(F.col("copies") - 1)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(sound, gone).otherwise(0)).alias("duplicate"), F.sum((sound & ~F.col("repeated") & F.col("truncated")).cast("long")).alias("truncated"))
    ordered = faults.repartitionByRange("conv_id", *_ORDER).sortWithinPartitions("conv_id", *_ORDER)
    segments = ordered.mapInArrow(_segments, _SEGMENT_SQL).repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    edits = segments.mapInArrow(_chained, "conv_id long, illegal long, cost long, audit string")
    return merged(counts, edits)


def merged(*parts: DataFrame) -> DataFrame:
    """Put columns of several tables with one row per conversation side by side, null ids included."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "conv_id"])


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits: conv_id, position (from 0), role and text of the turns that stay or come in.

    A conversation lies in one partition in its order. It passes through the task row
    by row; only its audit string is held in memory.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("audit"))
    rows = rows.withColumn("text_hash", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    both = edits.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(_applied, "conv_id long, position long, role string, text string")


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, length, at, position = "", 0, 0, 0
    for batch in batches:
        out = []

        def put(conversation, role, text):
            nonlocal position
            if role is None:  # an odd number of turns starts with a system turn
                role = ROLES[USER if (position - length) % 2 == 0 else ASSISTANT]
            out.append((conversation, position, role, text))
            position += 1

        for conversation, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                audit, at, position = edits, 0, 0
                length = len(edits) - edits.count("D")
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    put(conversation, role if edit == "K" else None, text)
            while audit[at:at + 1] == "I":
                put(conversation, None, "")
                at += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                             names=["conv_id", "position", "role", "text"])


def text_digests(repaired: DataFrame) -> DataFrame:
    """Return conv_id and repaired_sha256, the digest of all "role:text" lines, from the result of ``repaired_turns``."""
    def digest(batches):
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, members in itertools.groupby(rows, key=lambda r: r[0]):
            state = hashlib.sha256()
            for _, position, role, text in members:
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the faults, the cheapest edits and the repaired text's digest of every conversation.

    ``conversations`` may name further ids (conv_id). Those without turns have zeros, an
    empty audit and the digest of an empty text.
    """
    edits = stored(conversation_edits(turns), "edits")
    parts = [edits, text_digests(repaired_turns(turns, edits))]
    if conversations is not None:
        parts.append(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct())
    rest = {c: F.coalesce(c, F.lit(0)) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    rest |= {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))}
    return merged(*parts).withColumns(rest)
