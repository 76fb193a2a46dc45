"""Conversations brought into the order system, user, assistant, user, ...

Rows that are blank, repeated or cut off are found first. Then the cheapest
edits are chosen that leave turns in a valid order: Keep a row, Rerole it,
Delete it, or Insert an empty one. The choice is a shortest path through a
small state machine (Viterbi), and a conversation may be too long for one task.
So rows are cut into pieces that are solved side by side, by rank convergence:

1. each piece starts from a guessed vector, the cost still to come from each
   state at its end, and works backwards to the vector at its start;
2. where a conversation goes on in the next piece, the guess is replaced by
   that piece's vector and the piece is run again, until all vectors differ
   from those used by a constant only. Constants don't change any choice, so
   vectors are kept without them;
3. the vectors lead a trace forwards that takes the first letter in ASCII order
   among equally cheap edits. The state in which a piece is entered is guessed
   and mended in the same passes.

Defined cases: null roles and texts are one space, so such texts are blank.
Rows of a conversation are in order of turn, null turns first; equal turns
follow by role and a hash of the text. Repeated rows are duplicates. Rows
without conv_id are one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.tables import stored

#: Rows of a piece. Pieces count rows over the whole table, so most conversations lie in one.
PIECE = 4096
#: Where a conversation stands: nothing said yet, or the initial of who spoke last.
STATES = "^sua"
NEXT = {"^s": "s", "^u": "u", "su": "u", "ua": "a", "au": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A word character in the sense of the fault rules: anything but ASCII white space.
SOLID = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Costs:
    """What each edit costs. `truncated` is added for a cut-off row that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


Vector = tuple[int, ...]
FAR = 1 << 30


class Editor:
    """The state machine with edit costs.

    A row is one symbol: the initial of its role (`o` for other roles), in
    upper case if the row is cut off, or `x` if it must go."""

    def __init__(self, costs: Costs) -> None:
        self.costs = costs
        self.end = self.shift(self.inserted([0, FAR, FAR, 0]))
        self.before = cache(self._before)
        self.edit = cache(self._edit)

    @staticmethod
    def shift(vector: list[int]) -> Vector:
        return tuple(v - min(vector) for v in vector)

    def inserted(self, vector: list[int]) -> list[int]:
        """The vector once empty rows may be inserted first."""
        for _ in STATES:
            for k, state in enumerate(STATES):
                for role in ROLES:
                    if to := NEXT.get(state + role):
                        vector[k] = min(vector[k], self.costs.insert + vector[STATES.index(to)])
        return vector

    def moves(self, symbol: str, state: str) -> Iterator[tuple[str, int, str]]:
        """(letter, cost, next state) of each edit of a row."""
        yield "D", self.costs.delete, state
        if symbol != "x":
            extra = self.costs.truncated if symbol.isupper() else 0
            if to := NEXT.get(state + symbol.lower()):
                yield "K", extra, to
            for role in ROLES:
                if to := NEXT.get(state + role):
                    yield "R", extra + self.costs.rerole, to

    def raw(self, symbol: str, after: Vector) -> list[int]:
        return self.inserted([min(cost + after[STATES.index(to)] for _, cost, to in self.moves(symbol, state))
                              for state in STATES])

    def _before(self, symbol: str, after: Vector) -> Vector:
        """The vector before a row, given the one after it."""
        return self.shift(self.raw(symbol, after))

    def _edit(self, symbol: str, state: str, after: Vector) -> tuple[str, str, str]:
        """(letters, roles written, next state): the edits of a row and the
        inserts before it."""
        costs, letters, roles = self.raw(symbol, after), "", ""
        while True:
            best = costs[STATES.index(state)]
            found = [(letter, to, True) for letter, cost, to in self.moves(symbol, state)
                     if cost + after[STATES.index(to)] == best]
            found += [("I", to, False) for role in ROLES if (to := NEXT.get(state + role))
                      and self.costs.insert + costs[STATES.index(to)] == best]
            letter, state, done = min(found)
            letters += letter
            roles += "" if letter == "D" else state
            if done:
                return letters, roles, state

    def vectors(self, symbols: str, after: Vector) -> list[Vector]:
        """The vector before each row, and after the last."""
        out = [after]
        for symbol in reversed(symbols):
            out.append(self.before(symbol, out[-1]))
        return out[::-1]

    def trace(self, symbols: str, after: Vector, state: str, last: bool) -> tuple[list[str], list[str], str]:
        """(letters, roles written) of each row, and the state at the end. The
        last piece of a conversation ends with the inserts that complete it."""
        letters, roles = [], []
        for symbol, following in zip(symbols, self.vectors(symbols, after)[1:]):
            said, written, state = self.edit(symbol, state, following)
            letters.append(said)
            roles.append(written)
        while last and state in "su":
            state = NEXT[state + ("u" if state == "s" else "a")]
            letters[-1] += "I"
            roles[-1] += state
        return letters, roles, state


@cache
def editor(costs: Costs) -> Editor:
    return Editor(costs)


def in_order(rows: DataFrame) -> DataFrame:
    """The rows numbered by `place` from 0, conversation by conversation. No key
    is too frequent for it: rows that are equal in all else follow by `tie`."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    keys = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "digest", "tie")]
    told = rows.select("conv_id", "turn", F.coalesce(F.col("role"), F.lit(" ")).alias("role"), text.alias("text"),
                       F.xxhash64(text).alias("digest"), F.monotonically_increasing_id().alias("tie"))
    told = stored(told.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", "turn", "role", "text", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("offset")), "conversation_repair")
    # One row per task that wrote.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = told.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    return told.join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("offset")).drop(
        "part", "offset", "start")


def with_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, place, role, fault): each row's first fault, if any."""
    seen = ordered.select(
        "conv_id", "place", "role", F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("said"),
        (~F.col("text").rlike(SOLID)).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    first = seen.filter("not blank").groupBy("conv_id", "said").agg(F.min("place").alias("place"))
    return seen.join(first.select("place", F.lit(True).alias("first")), "place", "left").select(
        "conv_id", "place", "role",
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
        .when(F.col("truncated"), "truncated").alias("fault"))


def _same(a: str, b: str, step: int) -> Column:
    return (F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))) & (F.col(f"{a}.piece") == F.col(f"{b}.piece") + step)


def borders(pieces: DataFrame, costs: Costs) -> DataFrame:
    """What each piece at the end of a run of rows needs from its neighbours:
    `after`, the vector at its end, `enters`, the state at its start, `last`,
    whether its conversation ends there, and `said`, the role before it."""
    end = F.array(*map(F.lit, editor(costs).end))

    @F.pandas_udf("before array<int>, leaves string")
    def ends(symbols: pd.Series, after: pd.Series, enters: pd.Series, last: pd.Series) -> pd.DataFrame:
        e = editor(costs)
        found = []
        for s, a, state, final in zip(symbols, after, enters, last):
            a = tuple(map(int, a))
            found.append((e.vectors(s, a)[0], e.trace(s, a, state, final)[2]))
        return pd.DataFrame(found, columns=["before", "leaves"])

    here, ahead, behind = pieces.alias("here"), pieces.alias("ahead"), pieces.alias("behind")
    now = stored(here.join(ahead, _same("ahead", "here", 1), "left").join(behind, _same("here", "behind", 1), "left").select(
        "here.*", end.alias("after"), F.lit("^").alias("enters"), F.col("ahead.piece").isNull().alias("last"),
        F.right("behind.initials", F.lit(1)).alias("said")), "conversation_repair")
    while True:
        known = now.select("conv_id", "piece", ends("symbols", "after", "enters", "last").alias("x")).select(
            "conv_id", "piece", "x.*")
        joined = (now.alias("here").join(known.alias("ahead"), _same("ahead", "here", 1), "left")
                  .join(known.alias("behind"), _same("here", "behind", 1), "left"))
        after, enters = F.coalesce("ahead.before", "here.after"), F.coalesce("behind.leaves", "here.enters")
        changed = (after != F.col("here.after")) | (enters != F.col("here.enters"))
        now = stored(joined.select("here.conv_id", "here.piece", "here.symbols", "here.last", "here.said",
                                   after.alias("after"), enters.alias("enters"), changed.alias("changed")),
                     "conversation_repair")
        if now.filter("changed").isEmpty():
            return now.select("conv_id", "piece", "after", "enters", "last", "said")


def repair(rows: DataFrame, costs: Costs = Costs(), piece: int = PIECE) -> DataFrame:
    """The rows of all conversations (conv_id, turn, role, text) in order, with
    place, fault, `edits` (letters K, R, D and I for inserts around the row),
    `writes` (the roles' initials that these leave, one for each letter but D),
    `illegal` (whether this role may not follow the one before) and `cost`."""
    ordered = in_order(rows)
    initial = F.rpad("role", 1, " ")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))
    judged = stored(with_faults(ordered), "conversation_repair")
    listed = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"), initial.alias("initial"))))
    pieces = stored(judged.groupBy("conv_id", F.floor(F.col("place") / piece).alias("piece")).agg(listed.alias("rows")).select(
        "conv_id", "piece", F.col("rows")[0]["place"].alias("start"), F.array_join("rows.symbol", "").alias("symbols"),
        F.array_join("rows.initial", "").alias("initials")), "conversation_repair")
    # Only the first and the last conversation of a piece's rows can go on elsewhere.
    at_border = pieces.filter((F.col("start") % piece == 0) | ((F.col("start") + F.length("symbols")) % piece == 0))

    @F.pandas_udf("edits array<string>, writes array<string>")
    def traced(symbols: pd.Series, after: pd.Series, enters: pd.Series, last: pd.Series) -> pd.DataFrame:
        e = editor(costs)
        return pd.DataFrame([e.trace(s, tuple(map(int, a)), state, final)[:2]
                             for s, a, state, final in zip(symbols, after, enters, last)], columns=["edits", "writes"])

    p, b = pieces.alias("p"), borders(at_border, costs).alias("b")
    solved = p.join(b, _same("p", "b", 0), "left").select(
        "p.start", F.concat(F.coalesce("b.said", F.lit("")), "p.initials").alias("initials"),
        F.col("b.said").isNotNull().cast("int").alias("before"),
        traced("p.symbols", F.coalesce("b.after", F.array(*map(F.lit, editor(costs).end))),
               F.coalesce("b.enters", F.lit("^")), F.coalesce("b.last", F.lit(True))).alias("x"))
    pair = F.substr("initials", F.col("k") + F.col("before"), F.lit(2))  # also one character, for a first row
    edits = solved.select("start", "initials", "before", F.posexplode(F.arrays_zip("x.edits", "x.writes")).alias("k", "e")).select(
        (F.col("start") + F.col("k")).alias("place"), "e.edits", "e.writes",
        ((F.col("k") + F.col("before") > 0) & ~pair.isin("su", "ua", "au")).alias("illegal"))

    def letters(letter: str) -> Column:
        return F.length("edits") - F.length(F.replace("edits", F.lit(letter), F.lit("")))

    stays = F.when((F.col("fault") == "truncated") & (letters("D") == 0), costs.truncated).otherwise(0)
    return (ordered.join(judged.select("place", "fault"), "place").join(edits, "place")
            .withColumn("cost", costs.delete * letters("D") + costs.insert * letters("I") + costs.rerole * letters("R") + stays))


def new_rows(edits: str, writes: str, role: str, text: str) -> list[tuple[str, str]]:
    """(role, text) of the rows that an edited row leaves in the conversation."""
    kept = iter(writes)
    out = []
    for letter in edits.replace("D", ""):
        written = next(kept)
        out.append((role, text) if letter == "K" else (ROLES[written], text if letter == "R" else ""))
    return out


SUMMARY = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])
SUMMARY_TYPE = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string")


class _Summary:
    """What is known of one conversation while its rows pass by."""

    def __init__(self) -> None:
        self.turns: list[int] = []  # first, last, and how many different ones
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.audit: list[str] = []
        self.digest, self.rows = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, writes: str,
            illegal: bool, cost: int) -> None:
        if turn is not None:
            first, last, n = self.turns or (turn, None, 0)
            self.turns = [first, turn, n + (turn != last)]
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += illegal
        self.counts["cost"] += cost
        self.audit.append(edits)
        for who, said in new_rows(edits, writes, role, text):
            self.digest.update(f"{chr(10) * (self.rows > 0)}{who}:{said}".encode("utf-8", "surrogatepass"))
            self.rows += 1

    def row(self, conv_id: int | None) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return conv_id, gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation of repair(): missing turn numbers, faults,
    illegal neighbours, cost, all edits in order, and a digest of the repaired
    conversation as `role:text` lines.

    A digest needs its text in order, so each conversation passes through one
    task, row by row; only its letters are held."""
    columns = ["turn", "role", "text", "fault", "edits", "writes", "illegal", "cost"]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Summary | None = None
        conv_id, done = None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), SUMMARY)], schema=SUMMARY)

        for batch in batches:
            for key, *row in zip(*[batch.column(c).to_pylist() for c in ["conv_id", *columns]]):
                if now is None or key != conv_id:
                    if now:
                        done.append(now.row(conv_id))
                    now, conv_id = _Summary(), key
                now.add(*row)
            if done:
                yield out()
                done = []
        if now:
            done.append(now.row(conv_id))
            yield out()

    return (repaired.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "place", *columns[1:])
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(fold, SUMMARY_TYPE))
