"""Training examples for chat models: one per assistant turn, with all turns before it as context.

An example is plain text in which each turn reads ``<|start|>role<|message|>text<|end|>``.
Control strings inside roles and texts get a backslash after their first character, so they
cannot be taken for marks; one more is added where one stands already, which makes it reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Strings that the template or the tokenizers of common chat models read as control tokens.
CONTROL = (START, MESSAGE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
           "[INST]", "[/INST]")


def _pattern(control: tuple[str, ...], found: str) -> str:
    """Matches ``found`` (made from a first character) before any backslashes and the rest of a control string."""
    quoted = {first: "|".join(re.escape(mark[1:]) for mark in control if mark[0] == first)
              for first in {mark[0] for mark in control}}
    return "|".join(f"{found.format(re.escape(first))}(?=\\\\*(?:{rest}))" for first, rest in sorted(quoted.items()))


def escape(text: Column, control: tuple[str, ...] = CONTROL) -> Column:
    """Make control strings in a text harmless; ``unescape`` restores the text exactly.

    A control string needs two characters or more and none of the others' first characters inside it.
    """
    firsts = {mark[:1] for mark in control}
    if any(len(mark) < 2 or firsts & set(mark[1:]) or "\\" in mark for mark in control):
        raise ValueError("control strings must not hold the beginning of another one")
    return F.regexp_replace(text, _pattern(control, "{}"), r"$0\\")


def unescape(text: Column, control: tuple[str, ...] = CONTROL) -> Column:
    """The text that was given to ``escape``."""
    return F.regexp_replace(text, _pattern(control, r"(?<={})\\"), "")


def chat_examples(turns: DataFrame, reply_role: str = "assistant", control: tuple[str, ...] = CONTROL) -> DataFrame:
    """Turn conversations (``conv_id``, ``turn``, ``role``, ``text``) into training examples.

    Gives ``conv_id``, ``example`` (how many turns it holds), ``formatted`` and the part of it that is trained on, as
    ``loss_start`` (characters before it) and ``loss_length``: the text of the last turn, marks left out.
    Turns after the last reply form a last example of the whole conversation with a null ``loss_start``.
    ``last`` marks the example that holds all turns.

    Rows go by ``turn``, ties by role and text, nulls first; repeated rows are turns of their own. Null
    roles and texts count as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    marked = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    marked = marked.select("conv_id", F.struct(
        "turn", "role", "text", escape(F.col("role"), control).alias("name"),
        escape(F.col("text"), control).alias("body")).alias("one"))
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    upto = whole.select("conv_id", "turns", F.posexplode("turns").alias("at", "one"))
    final = F.col("at") == F.size("turns") - 1
    reply = F.col("one.role") == reply_role
    shown = F.transform(F.slice("turns", F.lit(1), F.col("at") + 1),
                        lambda one: F.concat(F.lit(START), one["name"], F.lit(MESSAGE), one["body"], F.lit(END)))
    length = F.char_length("one.body")
    return (upto.where(reply | final)
            .select("conv_id", (F.col("at") + 1).alias("example"), F.array_join(shown, "").alias("formatted"),
                    reply.alias("reply"), length.alias("length"), final.alias("last"))
            .select("conv_id", "example", "formatted",
                    F.when(F.col("reply"), F.char_length("formatted") - F.col("length") - len(END)).alias("loss_start"),
                    F.when(F.col("reply"), F.col("length")).otherwise(0).alias("loss_length"), "last"))


def read_turns(formatted: Column, control: tuple[str, ...] = CONTROL) -> Column:
    """The turns of a formatted text, as an array of (``role``, ``text``)."""
    pieces = F.split(formatted, re.escape(END))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substring(F.substring_index(piece, MESSAGE, 1), F.lit(len(START) + 1), F.char_length(piece)),
                 control).alias("role"),
        unescape(F.substring_index(piece, MESSAGE, -1), control).alias("text")))


def trained_text(examples: DataFrame, control: tuple[str, ...] = CONTROL) -> Column:
    """What an example trains on, as it was written; empty without a reply."""
    start = F.coalesce(examples["loss_start"], F.lit(0)) + 1
    return unescape(F.substring(examples["formatted"], start, examples["loss_length"]), control)
