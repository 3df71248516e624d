r"""Chat training examples by prefix-target expansion.

Every assistant turn becomes one example: all turns before it as context, and
only its own text trainable.  A turn is written as ``<turn ROLE>TEXT</turn>``
and a line feed.  Inside roles and texts ``\``, ``<`` and ``>`` are written as
``\\``, ``\l`` and ``\g``, so no text can pass for a marker, and ``read_turns``
gets back exactly what went in.

Odd rows: turns are ordered by turn number, null first, and equal numbers by role
and text; repeated rows are turns of their own; a null role or text is empty.
Turns after the last reply make a last row without trainable text, so no turn is
lost; a conversation without a reply has only that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    # Escaped text has no angle bracket, so "<" can hold the place of a backslash
    # until the escapes are read; then the two change places.
    text = F.replace(F.replace(text, F.lit("\\\\"), F.lit("<")), F.lit("\\g"), F.lit(">"))
    return F.translate(F.replace(text, F.lit("\\l"), F.lit("\\")), "<\\", "\\<")


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", target_role: str = "assistant") -> DataFrame:
    """``(conv_id, example, last, text, loss_start, loss_end)``.

    ``last`` marks the conversation's last example, which holds all its turns.  The characters ``loss_start`` to ``loss_end`` of ``text``, counted from 0 and
    without the last, are the trainable ones.
    """
    in_order = F.array_sort(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"))))
    marked = F.transform("turns", lambda t: F.struct(
        (t["role"] == target_role).alias("target"), F.length(escape(t["text"])).alias("size"),
        F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">"), escape(t["text"]), F.lit(END)).alias("line")))
    ends = F.filter(F.sequence(F.lit(1), F.size("marked")), lambda i: (
        F.element_at("marked", i)["target"] | (i == F.size("marked"))))
    last = F.element_at("marked", F.col("end"))
    loss_end = F.length("text") - len(END)
    return (turns.groupBy(F.col(conv_col).alias("conv")).agg(in_order.alias("turns"))
            .select("conv", marked.alias("marked"))
            .select("conv", "marked", F.posexplode(ends).alias("example", "end"))
            .select(F.col("conv").alias(conv_col), "example", (F.col("end") == F.size("marked")).alias("last"), last["target"].alias("target"), last["size"].alias("size"),
                    F.array_join(F.transform(F.slice("marked", 1, F.col("end")), lambda t: t["line"]), "").alias("text"))
            .select(conv_col, "example", "last", "text",
                    F.when(F.col("target"), loss_end - F.col("size")).otherwise(loss_end).alias("loss_start"),
                    loss_end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` turns of an example's text."""
    lines = F.split(text, END)
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line: F.struct(
        unescape(F.regexp_extract(line, r"(?s)^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_extract(line, r"(?s)^<turn [^>]*>(.*)$", 1)).alias("text")))


def read_loss_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The trainable text of an example."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def chat_digest(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, digests of the turns and trainable texts read from its examples."""
    loss = F.array_sort(F.collect_list(F.struct(
        "example", read_loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("text"))))
    return (examples.groupBy(conv_col)
            .agg(F.array_join(F.transform(loss, lambda e: e["text"]), "").alias("loss"),
                 read_turns(F.first(F.when(F.col("last"), F.col("text")), ignorenulls=True)).alias("turns"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select(conv_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.col("formatted_chars").cast("long").alias("formatted_chars")))
