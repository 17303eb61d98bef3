r"""One training example for every assistant reply.

Each assistant turn becomes an example of its own: all turns before it, written out as
context, and the reply, which alone is trained on. Contexts of one conversation repeat each
other, so the output grows with the number of its replies times its length. Turns after the
last reply come in one more example without a trained part, so that none is lost.

A turn is written as ``<s>role``, a line feed, the text, and ``</s>`` with a line
feed. Control strings of chat templates inside a text (``<s>``, ``</s>``, ``[INST]``,
``[/INST]``, ``<<SYS>>``, ``<</SYS>>``) get a backslash after their first character, or one
more if they have some, and lose it again when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
OPEN, CLOSE = "<s>", "</s>\n"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """The examples of ``conversations`` (conv_id, turn, role, text), each with its whole context.

    Columns: conv_id, position (of the example's last turn, from 0), formatted (all turns up to
    that one), and loss_start and loss_chars, the span of ``formatted`` that is trained on (null
    for turns after the last reply). Turns are ordered by turn, role and text, nulls first,
    so repeated turns stand side by side. Null texts and roles count as empty; line breaks
    in a role become spaces. Other columns are left out.
    """
    role = F.regexp_replace(F.coalesce(F.col("role").cast("string"), F.lit("")), r"[\r\n]", " ")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
                          .withColumn("body", escaped(F.col("text")))
                          .withColumn("said", F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit("\n"), "body", F.lit(CLOSE))))
    placed = turns.select("conv_id", (F.row_number().over(order) - 1).alias("position"), F.collect_list("said").over(so_far).alias("turns"),
                          (F.col("role") == ASSISTANT).alias("trained"), F.lead(F.lit(True)).over(order).isNull().alias("last"),
                          F.length("body").alias("body_chars"))
    return (placed.where("trained or last").withColumn("formatted", F.array_join("turns", ""))
                  .select("conv_id", "position", "formatted",
                          F.when(F.col("trained"), F.length("formatted") - len(CLOSE) - F.col("body_chars")).alias("loss_start"),
                          F.when(F.col("trained"), F.col("body_chars")).alias("loss_chars")))


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations read back from stored examples: digests of their turns and of the trained text.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every turn),
    loss_chars and loss_sha256 (all trained text in order) and formatted_chars
    (of the longest example, which holds every turn).
    """
    target = F.when(F.col("loss_start").isNotNull(), unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))))
    rows = examples.select("conv_id", "position", "formatted", F.coalesce(target, F.lit("")).alias("target"))
    joined = rows.groupBy("conv_id").agg(
        F.max_by("formatted", "position").alias("whole"), F.array_sort(F.collect_list(F.struct("position", "target"))).alias("targets"))
    # Each piece is a turn without its end mark; nothing follows the last mark.
    turns = F.filter(F.split("whole", CLOSE), lambda piece: piece != "")
    said = F.transform(turns, lambda piece: F.concat(unescaped(F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece))), F.lit("\n")))
    return (joined.withColumns({"said": said, "target": F.array_join("targets.target", "")})
                  .select("conv_id", F.size("said").cast("bigint").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                          F.length("target").cast("bigint").alias("loss_chars"), F.sha2("target", 256).alias("loss_sha256"),
                          F.length("whole").cast("bigint").alias("formatted_chars")))
