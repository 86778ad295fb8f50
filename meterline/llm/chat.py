r"""Chat formatting by prefix-target expansion.

Every assistant turn of a conversation becomes one example: all turns before it as
context, and that reply as the only trainable text. Turns after the last reply, and
conversations without a reply, give one more example that trains nothing, so that the
examples of a conversation always hold all of it.

A turn is written ``### role: text</turn>`` and a newline. Inside roles and texts the
characters of these marks are escaped (``\`` as ``\b``, ``#`` as ``\h``, ``<`` as ``\l``,
``:`` in roles as ``\c``), so that no text can imitate a mark and every text can be read
back.

Turns are ordered by ``turn`` (nulls first), equal ones by role and text; repeated rows
are repeated turns. Null roles and texts count as empty. Rows without a conversation id
form one conversation. Further columns are ignored. A conversation must fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    for mark, code in (("\\", "\\b"), ("#", "\\h"), ("<", "\\l")):
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    # The backslash comes last: until then it only begins the other codes.
    for mark, code in (("#", "\\h"), ("<", "\\l"), (":", "\\c"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def format_examples(turns: DataFrame) -> DataFrame:
    """One row per example of ``(conv_id, turn, role, text)`` rows.

    Columns: ``conv_id``, ``example`` (from 1), ``examples`` (of the conversation), ``text``,
    and the trainable characters as ``loss_start`` (from 0) and ``loss_length``.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    row = F.struct("turn", role.alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def head(turn: Column) -> Column:
        return F.concat(F.lit("### "), F.replace(escaped(turn["role"]), F.lit(":"), F.lit("\\c")), F.lit(": "))

    written = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (F.lower(t["role"]) == "assistant").alias("reply"), head(t).alias("head"), escaped(t["text"]).alias("text"),
        )).alias("turns"),
    )
    size = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), size), lambda k: F.element_at("turns", k)["reply"] | (k == size))
    target = F.element_at("turns", F.col("target"))
    context = F.transform(
        F.slice("turns", F.lit(1), F.col("target") - 1), lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END)))
    return (
        written.select("conv_id", "turns", F.size(targets).alias("examples"), F.posexplode(targets).alias("at", "target"))
        .select("conv_id", (F.col("at") + 1).alias("example"), "examples", F.array_join(context, "").alias("context"), target.alias("last"))
        .select(
            "conv_id", "example", "examples",
            F.concat("context", "last.head", "last.text", F.lit(TURN_END)).alias("text"),
            (F.length("context") + F.length("last.head")).alias("loss_start"),
            F.when(F.col("last.reply"), F.length("last.text")).otherwise(0).alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns written in an example: an array of ``(role, text)``."""
    parts = F.filter(F.split(text, TURN_END), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substr(part, F.lit(5)), ": ", 1)).alias("role"),
        unescaped(F.substr(part, F.locate(": ", part) + 2)).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the examples back: digests of each conversation's turns and of its trainable text."""
    whole = F.when(F.col("example") == F.col("examples"), read_turns(F.col("text")))
    lines = F.transform(whole, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    reply = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id", "example", F.size(whole).alias("n"), F.sha2(F.array_join(lines, ""), 256).alias("turns"),
        reply.alias("reply"), F.length("text").alias("chars"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"]), "")
    return (
        read.groupBy("conv_id")
        .agg(F.max("n").cast("long").alias("n_turns"), F.max("turns").alias("turns_sha256"), replies.alias("loss"),
             F.sum("chars").cast("long").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
    )
