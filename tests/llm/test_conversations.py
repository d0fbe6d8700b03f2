"""The conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest

from kestrel.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def expected(rows):
    """The report of one conversation. Edits are tried for every pattern of roles that is not too long."""
    seen, kinds = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\x0c\r")
        kinds.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(r[1] or " ")[0] for r in rows]
    ways = {"": [(0, "", [])]}  # roles so far: (cost, audit, lines)
    longest = 2 * len(rows) + 3

    def inserted(ways):
        for _ in range(longest):
            more = {}
            for roles, found in ways.items():
                for role in ("user", "assistant"):
                    if len(roles) < longest and fits(roles + role[0]):
                        more.setdefault(roles + role[0], []).extend((c + 2, a + "I", x + [f"{role}:"]) for c, a, x in found)
            before = {k: v for k, v in ways.items()}
            for roles, found in more.items():
                before[roles] = [min(before.get(roles, []) + found)]
            if before == ways:
                return ways
            ways = before
        return ways

    def fits(roles):
        return SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua")

    for (_, role, text), kind in zip(rows, kinds):
        role, text = role or "", text or ""
        after = {}
        for roles, found in inserted(ways).items():
            for cost, audit, lines in found:
                options = [(roles, cost + 3, audit + "D", lines)]
                if kind not in ("blank", "duplicate"):
                    late = kind == "truncated"
                    options.append((roles + (role or " ")[0], cost + late, audit + "K", lines + [f"{role}:{text}"]))
                    options += [(roles + r[0], cost + 2 + late, audit + "R", lines + [f"{r}:{text}"]) for r in ("user", "assistant")]
                for new, *way in options:
                    if fits(new):
                        after[new] = [min(after.get(new, []) + [tuple(way)])]
        ways = after
    cost, audit, lines = min(w for roles, found in inserted(ways).items() if SOUND.fullmatch(roles) for w in found)
    turns = [r[0] for r in rows if r[0] is not None]
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, "blank": kinds.count("blank"), "duplicate": kinds.count("duplicate"),
            "truncated": kinds.count("truncated"), "illegal": sum("".join(p) not in ("su", "ua", "au") for p in itertools.pairwise(initials)),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    made = {}
    for c in range(120):
        turns = [(t, rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]), rng.choice(["Yes.", "No!", "why", " ", "", None, f"Turn {t}. ", "So?\n"]))
                 for t in range(rng.randint(1, 9)) if rng.random() < 0.9]
        turns += turns[-1:] * rng.choice([0, 0, 1, 3])
        made[c] = turns
    made[500] = [(None, "user", "Hi."), (None, "user", "Hi."), (3, "assistant", "Yes."), (7, "user", "cut")]
    made[None] = [(0, "user", "Who?"), (1, "assistant", "Me.")]
    made[501] = [(t, "assistant" if t % 5 else "user", f"Turn {t}.") for t in range(20)]
    return {c: turns for c, turns in made.items() if turns}


def in_order(turns):
    return sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0))


def test_reports_equal_a_search_over_all_edits(spark, chats):
    rows = [(c, t, role, text, "clash") for c, turns in chats.items() for t, role, text in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*chats, 900]], "conv_id long")
    found = {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in conversations.repair_report(frame, ids).collect()}
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    assert found == {c: expected(in_order(turns)) for c, turns in chats.items()} | {900: nothing}


def test_long_conversations_are_searched_in_segments(chats, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", 3)
    for c, turns in chats.items():
        seen, rows = set(), []
        for t, role, text in in_order(turns):
            role, text = role or "", text or ""
            rows.append({"conv_id": c, "turn": t, "role": role, "text_hash": b"", "blank": not text.strip(), "copies": 1,
                         "truncated": text.strip()[-1:] not in tuple(".!?"), "repeated": (role, text) in seen})
            seen.add((role, text))
        segments = conversations._segments(iter([pa.RecordBatch.from_pylist(rows)]))
        [edits] = [r for batch in conversations._chained(segments) for r in batch.to_pylist()]
        want = expected(in_order(turns))
        assert (edits["illegal"], edits["cost"], edits["audit"]) == (want["illegal"], want["cost"], want["audit"])


def test_no_turns_give_no_report(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty, empty).count() == 0
