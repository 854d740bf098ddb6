"""Turn conversations into training examples, one for each reply.

An example holds all turns up to an assistant's reply as one string. Only
the reply is trained on; the turns before it are its context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn reads START role SAYS text END.
START, SAYS, END = "<|start|>", "<|message|>", "<|end|>"
#: What must not stand in a text: any "<|", and the control strings of common vocabularies (<s>, </s>, [INST], [/INST]).
CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, and one more where some stand there."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def reply_examples(turns: DataFrame, trained_role: str = "assistant", keep_rest: bool = False) -> DataFrame:
    """One example for every turn of `trained_role`, with all turns before it.

    `turns` has conv_id, turn, role and text. Returns conv_id, example (from
    1), n_turns, last (whether it is the conversation's last example), text,
    loss_start and loss_chars: the code points before the part to train on,
    and its length. With `keep_rest`, turns behind the last reply give one
    more example without a trained part, so that no turn is lost.

    Turns follow each other by turn, then role and text; a missing number
    comes first. Null texts and roles count as empty, repeated rows are
    turns of their own, and rows without a conv_id form one conversation. A
    conversation must fit one row, as its last example holds all of it. An
    empty table gives no rows; other columns are ignored.
    """
    role, text = (escape(F.coalesce(F.col(name), F.lit(""))) for name in ("role", "text"))
    trained = F.when(F.col("role") == trained_role, F.length(text))
    turn = F.struct("turn", F.concat(F.lit(START), role, F.lit(SAYS), text, F.lit(END)).alias("piece"), trained.cast("bigint").alias("trained"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    is_end = lambda at: F.get("turns", at - 1)["trained"].isNotNull() | (F.lit(keep_rest) & (at == F.size("turns")))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), is_end)
    examples = whole.withColumn("ends", ends).select("conv_id", "turns", F.size("ends").alias("n_examples"), F.posexplode("ends").alias("at", "n_turns"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n_turns")), lambda t: t["piece"]), "")
    loss = F.coalesce(F.get("turns", F.col("n_turns") - 1)["trained"], F.lit(0))
    made = examples.select("conv_id", (F.col("at") + 1).alias("example"), "n_turns", (F.col("at") + 1 == F.col("n_examples")).alias("last"), context.alias("text"), loss.alias("loss_chars"))
    return made.withColumn("loss_start", F.length("text") - len(END) - F.col("loss_chars"))


def reply(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The part of an example to train on, as it was written."""
    return unescape(F.substring(text, loss_start.cast("int") + 1, loss_chars.cast("int")))


def transcript(text: Column) -> Column:
    """An example's turns as they were written: role, line feed, text, line feed."""
    return unescape(F.replace(F.replace(F.replace(text, F.lit(START), F.lit("")), F.lit(SAYS), F.lit("\n")), F.lit(END), F.lit("\n")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (of the transcript), loss_chars
    and loss_sha256 (of all replies in order) and formatted_chars (of all
    examples).
    """
    said = reply(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    turns = F.struct((F.size(F.split("text", r"<\|start\|>")) - 1).cast("bigint").alias("n"), F.sha2(transcript(F.col("text")), 256).alias("sha256"))
    # Only short columns go on to the grouping: contexts repeat, and none has to be sorted or moved.
    read = examples.select("conv_id", "example", said.alias("reply"), F.when(F.col("last"), turns).alias("turns"), F.length("text").cast("bigint").alias("chars"))
    one = read.groupBy("conv_id").agg(
        F.max("turns").alias("turns"), F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"), F.sum("chars").alias("formatted_chars")
    )
    replies = one.withColumn("replies", F.array_join(F.col("replies")["reply"], ""))
    loss = F.length("replies").cast("bigint").alias("loss_chars"), F.sha2(F.col("replies"), 256).alias("loss_sha256")
    return replies.select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha256").alias("turns_sha256"), *loss, "formatted_chars")
