"""Chat conversations as training text with a loss mask.

A declarative template says how a turn begins and ends and which roles carry
loss. A finite-state machine over the roles checks the turn order. Each
conversation becomes an array of segments (text, loss), whose texts joined
are the training text.

Control strings such as `<|im_end|>` inside a text would end a turn early.
They are escaped by a backslash between `<` and `|`, and one more where there
are some already, so `unescape` restores every text exactly.

Defined cases: a null text or role is empty; turns with equal numbers follow
by role, then text; repeated rows are repeated turns; an empty table gives an
empty result. A conversation in a wrong order is formatted too, with valid
false.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written, and which role may follow which."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    #: (state, role) to the next state. Any other pair is an error.
    moves: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "system",
        ("start", "user"): "user",
        ("system", "user"): "user",
        ("user", "assistant"): "assistant",
        ("assistant", "user"): "user",
    })


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def in_order(turns: Column, template: Template) -> Column:
    """Whether the state machine accepts the roles of the turns."""
    moves = F.create_map(*chain.from_iterable(
        (F.lit(f"{state} {role}"), F.lit(to)) for (state, role), to in template.moves.items()))
    last = F.aggregate(turns, F.lit(template.start),
                       lambda state, t: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(" "), t["role"])),
                                                   F.lit("error")))
    return last != "error"


def format_chats(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conv_id: valid, and segments, an array of (text, loss).

    rows has conv_id, turn, role and text. A conversation must fit in memory,
    as it does in a training sequence.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.col("turns")
    # A role is URL-encoded, so that it can hold neither a control string nor a line break.
    segments = F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(template.begin), F.url_encode(t["role"]), F.lit(template.after_role)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", in_order(turns, template).alias("valid"), segments.alias("segments")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(formatted, r"\Q" + template.end + r"\E")  # a part for each turn, and the empty rest
    start = len(template.begin) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.after_role, 1)
        return F.struct(F.url_decode(F.substr(role, F.lit(start))).alias("role"),
                        unescape(F.substr(part, F.length(role) + len(template.after_role) + 1)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def learned_text(segments: Column) -> Column:
    """The text under the loss mask as it was said. Each segment is unescaped by
    itself, as the end of one and the start of the next may look like an escape."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_and_read_back(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations and read the output again: digests of the turns and of
    the text under the loss mask show that nothing is lost or added."""
    done = format_chats(rows, template).select(
        "conv_id", "valid", F.array_join(F.col("segments")["text"], "").alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    read = done.withColumn("turns", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
