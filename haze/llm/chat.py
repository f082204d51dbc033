"""Conversations as training text, with expressions of Spark only.

A block of one speaker looks like ``<|im_start|>role``, a line end, the texts with
``<|im_sep|>`` between them, and ``<|im_end|>``.  Texts that contain control strings
are escaped, so the conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``, which starts every control string."""
    return F.replace(F.replace(text, F.lit("<~"), F.lit("<~~")), F.lit("<|"), F.lit("<~|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<~|"), F.lit("<|")), F.lit("<~~"), F.lit("<~"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation: ``conv_id``, its ``formatted`` text and the loss mask.

    ``mask`` cuts the formatted text into spans in order: their ``text``, and whether a
    training loss ``counts`` it.  Only what assistants said counts, without control strings.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by number, equal
    numbers by role and text, and repeated rows stay.  Adjacent turns of one role share a
    block.  Null roles and texts count as empty; rows without an id form one conversation.  Other columns
    have no effect, and an empty table gives an empty one.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<~n"))
    said = F.struct("turn", role.alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def spans(turn: Column, at: Column) -> Column:
        opening = F.concat(F.lit(START), turn.role, F.lit("\n"))
        before = F.get("turns", at - 1).role
        control = F.when(at == 0, opening).when(before == turn.role, F.lit(SEPARATOR)).otherwise(
            F.concat(F.lit(END), opening))
        return F.array(F.struct(control.alias("text"), F.lit(False).alias("counts")),
                       F.struct(turn.text.alias("text"), (turn.role == "assistant").alias("counts")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("counts")))
    masked = sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", spans)), end).alias("mask"))
    return masked.select("conv_id", F.array_join("mask.text", "").alias("formatted"), "mask")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, as they were before."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, quoted(START)), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        inside = F.substr(block, F.char_length(role) + 2, F.char_length(block) - F.char_length(role) - 1 - len(END))
        name = unescaped(F.replace(role, F.lit("<~n"), F.lit("\n")))
        return F.transform(F.split(inside, quoted(SEPARATOR)),
                           lambda text: F.struct(name.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns, read from the formatted text, and of what its loss mask counts."""
    rows = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("mask", lambda s: s.counts), lambda s: unescaped(s.text)), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"),
                       F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
