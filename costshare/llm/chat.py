"""Chat formatting: one training example per assistant turn.

Every assistant turn becomes an example whose text holds all turns up to it
and whose loss mask covers only that reply. Turns are marked as

    <|im_start|>role
    text<|im_end|>

and every ``<|`` inside a text gets a backslash (``<\\|``; existing ones get one
more), so texts cannot forge a mark and are restored exactly.

Turns are ordered by turn number, then role and text; repeated rows stay
turns of their own. Null text and role count as empty, rows with a null
conversation id form one conversation. Turns after the last reply, or a chat without replies,
give a closing example with an empty mask, so no turn is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """Examples of a table with columns conv_id, turn, role and text.

    Returns conv_id, example (number of the turn it ends with, from 1),
    formatted, loss_start and loss_length (code points of the mask in
    ``formatted``). Other columns are not carried.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    chats = chats.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("body"))).alias("parts"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("parts")),
        lambda i: F.element_at("replies", i) | (i == F.size("parts")),
    )
    upto = F.slice("parts", 1, F.col("example"))
    last = F.element_at("parts", F.col("example"))
    return (
        chats.select("conv_id", "replies", "parts", F.explode(ends).alias("example"))
        .select(
            "conv_id",
            "example",
            F.array_join(F.transform(upto, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
            F.length(last["body"]).alias("body_length"),
            F.element_at("replies", F.col("example")).alias("reply"),
        )
        .select(
            "conv_id",
            "example",
            "formatted",
            (F.length("formatted") - len(END) - F.col("body_length")).alias("loss_start"),
            F.when(F.col("reply"), F.col("body_length")).otherwise(0).alias("loss_length"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text holds."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.length(role) + 2
        text = F.substr(part, start, F.length(part) - start + 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its trainable text, read back from the examples.

    ``formatted_chars`` counts the code points of all its examples.
    """
    target = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    chats = (
        prefix_target_examples(conversations)
        .groupBy("conv_id")
        .agg(
            F.max_by("formatted", "example").alias("whole"),
            F.sort_array(F.collect_list(F.struct("example", target.alias("text")))).alias("targets"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join("targets.text", "").alias("loss"), "formatted_chars")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
