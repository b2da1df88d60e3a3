"""Conversations as training texts with a loss mask, as Spark expressions.

Turns of a conversation are sorted and written between control marks:

    <|im_start|>user\nHello<|im_end|><|im_start|>assistant\nHi<|im_next|>How are you?<|im_end|>

Neighbouring turns of one role share a message, with ``<|im_next|>`` between them.
Marks inside a text get a backslash after ``<``, so they can't be mistaken for
control marks, and reading a formatted text gives back all roles and texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without control marks: one more backslash in each ``<\\...\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """A role on one line."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def formatted(turns: DataFrame) -> DataFrame:
    """conv_id and ``segments`` of each conversation: pieces of text, each with a
    flag whether it counts for the loss. Joined, they are the formatted text.

    ``turns`` has conv_id, turn, role and text; other columns aren't read. Turns
    are ordered by number, NULL first, equal ones by role and text; repeated rows
    are turns of their own. A NULL role or text counts as empty, NULL conv_ids are
    one conversation. Only texts of assistant turns count for the loss. Escaping
    and partial lists come before the shuffle; a conversation becomes one row, so
    its size is bounded by a task's memory.
    """
    none = F.lit("")
    turn = F.struct("turn", _escaped_role(F.coalesce("role", none)).alias("role"),
                    escaped(F.coalesce("text", none)).alias("text"))
    sorted_turns = (turns.select("conv_id", turn.alias("item")).groupBy("conv_id")
                    .agg(F.sort_array(F.collect_list("item")).alias("turns")))
    roles = F.transform("turns", lambda t: t["role"])
    neighbours = F.arrays_zip(
        F.col("turns").alias("turn"),
        F.concat(F.array(F.lit(None).cast("string")), F.slice(roles, 1, F.size("turns") - 1)).alias("before"),
        F.concat(F.slice(roles, 2, F.size("turns")), F.array(F.lit(None).cast("string"))).alias("after"))

    def segments(x: Column) -> Column:
        role = x["turn"]["role"]
        opening = F.when(role.eqNullSafe(x["before"]), F.lit(NEXT)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        closing = F.when(role.eqNullSafe(x["after"]), F.lit("")).otherwise(F.lit(END))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(segment(opening, F.lit(False)), segment(x["turn"]["text"], role == TRAINED_ROLE),
                       segment(closing, F.lit(False)))

    return sorted_turns.select("conv_id", F.flatten(F.transform(neighbours, segments)).alias("segments"))


def joined(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Array of (role, text) turns that a formatted text was made of."""
    messages = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        content = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        return F.transform(F.split(content, r"<\|im_next\|>"), lambda t: F.struct(
            _unescaped_role(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def round_trip_report(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its format."""
    read = formatted(turns).select("conv_id", "segments", joined(F.col("segments")).alias("formatted"))
    read = read.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("loss"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
