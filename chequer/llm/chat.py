"""Chat transcripts as training text, with the parts to learn from marked.

Turns are sorted inside each conversation and written between control strings:

    <s>role<:>text<,>text</s><s>role<:>text</s>

Adjacent turns of one role share a block, divided by ``<,>``. Control strings of this
and other common templates that occur inside a text get a backslash after their first
character (and one more if they have some already), which reading back takes away
again, so no text can forge a turn and none is changed. Everything is built from
Spark's own expressions.

Rows with a null text count as empty turns; a null role is an empty one, a null turn
number sorts first, and rows with equal numbers are ordered by role and text. A
conversation's text is one value of one row, so one conversation has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, NEXT, CLOSE = "<s>", "<:>", "<,>", "</s>"
# What stands after the first character of each control string that texts must not hold.
CONTROL_TAILS = r"s>|:>|,>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL_TAILS}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL_TAILS}))", "$1$2")


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``segments`` of it, each with a ``loss`` flag.

    The segments joined together are the formatted text; those with the flag hold the
    texts of the ``learn`` role and nothing else.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conv)).agg(F.sort_array(F.collect_list(said)).alias("_turns"))
    at = lambda i: F.get("_turns", i)["role"]
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss") if isinstance(loss, bool) else loss.alias("loss"))
    segments = F.flatten(F.transform("_turns", lambda x, i: F.array(
        piece(F.when((i > 0) & (at(i - 1) == x["role"]), F.lit(NEXT)).otherwise(F.concat(F.lit(OPEN), escape(x["role"]), F.lit(SAYS))), False),
        piece(escape(x["text"]), x["role"] == learn),
        piece(F.when(at(i + 1) == x["role"], F.lit("")).otherwise(F.lit(CLOSE)), False))))
    return (sorted_turns.select(conv, segments.alias("segments"))
            .select(conv, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), as they were before formatting."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.element_at(F.split(b, SAYS, 2), 2), NEXT),
        lambda t: F.struct(unescape(F.substring(F.element_at(F.split(b, SAYS, 2), 1), len(OPEN) + 1, 1 << 30)).alias("role"),
                           unescape(t).alias("text")))))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, one piece after the other, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Digests read back from the formatted conversations, for comparing them with their source.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_*`` the learned text.
    """
    out = format_conversations(turns).withColumns({"_read": read_turns(F.col("formatted")), "_loss": learned_text(F.col("segments"))})
    lines = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("_read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                      F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
