"""Turn conversations into training examples, one per assistant turn.

Each example holds all earlier turns as context and one reply, and only that reply is trainable. Turns are
marked ``<turn role>`` and ``</turn>``. ``<`` and ``&`` inside roles and texts are written as entities,
so no text can imitate a marker, and reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, OPENED, CLOSE = "<turn ", ">", "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _role(role: Column) -> Column:
    """A role ends at ``>``, so that character is written as an entity too."""
    return F.replace(escape(role), F.lit(">"), F.lit("&gt;"))


def reply_examples(turns: DataFrame, target: str = "assistant") -> DataFrame:
    """One example per turn of role ``target`` from rows (conv_id, turn, role, text).

    Returns conv_id, example (position of its last turn from 0), text, and the trainable part of
    the text as code points ``loss_start`` to ``loss_end``. Turns are ordered by turn, then role and
    text, NULL first; repeated rows stay repeated turns. Turns after the last reply form a last
    example without a trainable part (``loss_start`` = ``loss_end``), so no turn is lost. NULL
    roles and texts count as empty. Further columns of ``turns`` are ignored.
    """
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    marked = talks.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), _role(t["role"]), F.lit(OPENED), escape(t["text"]), F.lit(CLOSE))).alias("marked"))
    last = F.size("turns") - 1
    ends = marked.select("conv_id", "turns", "marked", F.explode(F.filter(
        F.sequence(F.lit(0), last),
        lambda i: (F.get("turns", i)["role"].eqNullSafe(target)) | (i == last))).alias("example"))
    turn = F.get("turns", F.col("example"))
    ended = ends.select(
        "conv_id", "example",
        F.array_join(F.slice("marked", F.lit(1), F.col("example") + 1), "").alias("text"),
        F.when(turn["role"].eqNullSafe(target), F.char_length(escape(turn["text"]))).otherwise(0).alias("loss"))
    end = F.char_length("text") - len(CLOSE)
    return ended.select("conv_id", "example", "text", (end - F.col("loss")).alias("loss_start"), end.alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trainable text as read from its examples.

    The example with the most turns holds the whole conversation. Trainable parts are joined in
    order. ``formatted_chars`` counts the code points of all examples.
    """
    loss = unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    talks = examples.select("conv_id", "example", "text", loss.alias("loss")).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
        F.sum(F.char_length("text")).alias("formatted_chars"))
    turns = F.filter(F.split("text", CLOSE), lambda t: t != "")
    mark = lambda t: F.instr(t, OPENED)
    role = lambda t: F.replace(F.substr(t, F.lit(len(OPEN) + 1), mark(t) - len(OPEN) - 1), F.lit("&gt;"), F.lit(">"))
    listed = F.transform(turns, lambda t: F.concat(
        unescape(role(t)), F.lit("\n"), unescape(F.substr(t, mark(t) + 1)), F.lit("\n")))
    return talks.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
