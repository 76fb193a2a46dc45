"""Conversation repair against an exhaustive search of edits."""

import hashlib
import heapq
import random
import re

from spendcast.llm.conversation_repair import ROLES, repair, summarize

ROWS = "conv_id long, turn long, role string, text string"


def least_audit(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cheapest edits of (role, fault) rows, then the ASCII-least, found by
    trying every edit at every place."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, audit, k, state = heapq.heappop(todo)
        if (k, state) in seen:
            continue
        seen.add((k, state))
        if k == len(rows) and state in ("", "a"):
            return cost, audit
        for role in "ua":
            if role in follows[state]:
                heapq.heappush(todo, (cost + 5, audit + "I", k, role))
        if k < len(rows):
            role, fault = rows[k]
            extra = 5 * (fault == "truncated")
            heapq.heappush(todo, (cost + 2, audit + "D", k + 1, state))
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in follows[state]:
                    heapq.heappush(todo, (cost + extra, audit + "K", k + 1, role[:1]))
                for new in "ua":
                    if new in follows[state]:
                        heapq.heappush(todo, (cost + extra + 1, audit + "R", k + 1, new))


def expected(rows: list[tuple]) -> dict:
    """What the summary of one conversation must say. Its rows have different turns."""
    rows = sorted(((t is not None, t or 0), t, *(" " if v is None else v for v in (r, x))) for _, t, r, x in rows)
    seen, judged = set(), []
    for _, _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
        judged.append((role, fault))
    cost, audit = least_audit(judged)
    turns = [t for _, t, _, _ in rows if t is not None]
    out, k, state = [], 0, ""
    for letter in audit:
        _, _, role, text = rows[k] if letter != "I" else (0, 0, "", "")
        k += letter != "I"
        if letter == "K":
            state = role[0]
        elif letter != "D":
            state = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
            role = ROLES[state]
        if letter != "D":
            out.append(f"{role}:{text}")
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(judged, judged[1:])]
    return {"gaps": turns and max(turns) - min(turns) + 1 - len(set(turns)) or 0,
            **{f: sum(x == f for _, x in judged) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


def check(spark, rows: list[tuple], piece: int) -> None:
    found = {r.conv_id: r.asDict() for r in summarize(repair(spark.createDataFrame(rows, ROWS), piece=piece)).collect()}
    by_conversation = {}
    for row in rows:
        by_conversation.setdefault(row[0], []).append(row)
    assert found == {c: {"conv_id": c, **expected(r)} for c, r in by_conversation.items()}


def test_edits_are_the_cheapest(spark):
    """Made-up turns with every fault; pieces of five rows cut most conversations."""
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 8, 30])):
            if rng.random() < 0.9:
                rows.append((conv, turn + rng.randrange(2) * 100, rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                             rng.choice(["Yes.", "No!", f"Turn {turn}.", f"Turn {turn}?", "cut off", "", " \n", None, "Ends so. \n"])))
    rows = list({r[:2]: r for r in rows}.values())
    check(spark, rows, piece=5)


def test_odd_rows(spark):
    rows = [(None, None, "user", "Null keys."), (1, None, "user", "Hi."), (1, 5, "assistant", "Hello."), (2, 1, None, None),
            (3, 1, "user", "é  a."), (3, 2, "assistant", "x" * 300_000 + ".")]
    check(spark, rows, piece=4096)
    # Repeated rows are duplicates of the first.
    twice = summarize(repair(spark.createDataFrame([(1, 1, "user", "A."), (1, 2, "assistant", "B.")] * 2, ROWS))).first()
    assert (twice.duplicate, twice.audit, twice.cost) == (2, "KDKD", 4)
    assert summarize(repair(spark.createDataFrame([], ROWS))).count() == 0


def test_one_long_conversation(spark):
    """All rows belong to one conversation, which spans many pieces."""
    rng = random.Random(5)
    rows = [(7, t, "user" if (t % 2 == 0) ^ (rng.random() < 0.1) else "assistant", f"{t}.") for t in range(2000)]
    check(spark, rows, piece=64)
