"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trainable. A conversation that ends in another
role's turn gives one more example without a trainable part, so no turn is
lost. Each turn is written as::

    <|turn|>ROLE<|text|>TEXT<|end|>

``<|`` never occurs inside a role or text: a backslash is put between the two
characters, and one is added where backslashes already stand there. That makes
the escaping reversible, and a conversation can quote the markers without being
taken for them. A null role or text is written as an empty string.

Only built-in functions run. A conversation is one unit of output, so its turns
meet in one row; different conversations spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without the marker opening ``<|``; a null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def prefix_examples(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per assistant turn, from a table of one turn per row.

    Columns: the conversation, ``example`` (how many turns it holds), ``text``,
    ``loss_start`` and ``loss_length`` (the trainable characters of ``text``,
    the start counted from 0) and ``complete`` (whether it holds the whole
    conversation). Turns with equal numbers are ordered by role and text.
    """
    ordered = turns.groupBy(F.col(conversation_col).alias("conversation")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.col(turn_col).alias("n"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
            )
        ).alias("turns")
    )
    written = ordered.select(
        "conversation",
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
                escape(t["text"]).alias("body"),
                t["role"].eqNullSafe(F.lit(trained_role)).alias("trained"),
            ),
        ).alias("turns"),
    )
    size = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | F.get("turns", i - 1)["trained"])
    each = written.select("*", F.explode(ends).alias("example")).select(
        "*",
        F.get("turns", F.col("example") - 1).alias("last"),
        F.array_join(
            F.transform(
                F.slice("turns", F.lit(1), F.col("example") - 1),
                lambda t: F.concat(t["head"], t["body"], F.lit(END)),
            ),
            "",
        ).alias("context"),
    )
    return each.select(
        F.col("conversation").alias(conversation_col),
        "example",
        F.concat("context", "last.head", "last.body", F.lit(END)).alias("text"),
        (F.length("context") + F.length("last.head")).alias("loss_start"),
        F.when(F.col("last.trained"), F.length("last.body")).otherwise(0).alias("loss_length"),
        (F.col("example") == size).alias("complete"),
    )


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` turns of an example's text, as they were before formatting."""
    parts = F.transform(F.split(text, r"<\|end\|>"), lambda p: F.split(p, r"<\|turn\|>|<\|text\|>"))
    return F.transform(
        F.filter(parts, lambda p: F.size(p) == 3),
        lambda p: F.struct(unescape(F.get(p, 1)).alias("role"), unescape(F.get(p, 2)).alias("text")),
    )


def trainable_text(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """The reply under the loss mask, as it was before formatting."""
    return unescape(F.substring(text, loss_start + 1, loss_length))


def conversation_digest(examples: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Per conversation, counts and hashes read back from its examples.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn and
    ``loss_sha256`` all trainable text in order. Comparing them with the source
    table shows that formatting lost nothing and trains on each reply once.
    """
    read = examples.select(
        conversation_col,
        "example",
        F.when(F.col("complete"), read_turns(F.col("text"))).alias("turns"),
        trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("reply"),
        F.length("text").alias("chars"),
    )
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    short = read.select(
        conversation_col,
        F.struct("example", "reply").alias("reply"),
        "chars",
        F.when(F.col("turns").isNotNull(), F.size("turns")).alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
    )
    merged = short.groupBy(conversation_col).agg(
        F.max("n_turns").cast("bigint").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list("reply")), lambda r: r["reply"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return merged.select(
        conversation_col,
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
