"""Chat conversations as training examples, one for each reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is written <s>role[INST]text</s>, a reply to learn <s>role[/INST]text</s>.
OPEN, CLOSE, READ, WRITE = "<s>", "</s>", "[INST]", "[/INST]"
#: A control string, with any backslashes after its first character.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """The text with a backslash in each control string, or one more where it has some."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def reply_examples(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    reply_role: str = "assistant",
) -> DataFrame:
    """``id_col, example, text, loss_start, loss_chars``: a training example for every reply.

    An example holds all turns before its reply, then the reply, whose characters
    ``[loss_start, loss_start + loss_chars)`` are the only ones to learn; earlier replies are
    context. Turns after the last reply form an example of the whole conversation with
    nothing to learn, so no turn is lost. Examples count from 0.

    Turns stand in order of ``turn_col``, null first, equal ones by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty; rows with a null id form one
    conversation. Control strings inside roles and texts are escaped and can be restored.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), escaped(F.col(text_col)).alias("text")
    )))
    role, text = lambda t: escaped(t["role"]), lambda t: t["text"]
    written = F.transform("turns", lambda t: F.concat(F.lit(OPEN), role(t), F.lit(READ), text(t), F.lit(CLOSE)))
    is_target = lambda t, i: (t["role"] == reply_role) | (i == F.size("turns") - 1)
    targets = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: is_target(F.get("turns", i), i))
    context = F.array_join(F.slice("written", 1, F.col("at")), "")
    last = F.get("turns", F.col("at"))
    learn = last["role"] == reply_role
    head = F.concat(F.lit(OPEN), role(last), F.when(learn, WRITE).otherwise(READ))
    return (
        conversations.groupBy(F.col(id_col).alias("conversation"))
        .agg(turns.alias("turns"))
        .select("conversation", "turns", written.alias("written"))
        .select("*", F.posexplode(targets).alias("example", "at"))
        .select("conversation", "example", context.alias("context"), head.alias("head"), last["text"].alias("reply"), learn.alias("learn"))
        .select(
            F.col("conversation").alias(id_col),
            "example",
            F.concat("context", "head", "reply", F.lit(CLOSE)).alias("text"),
            (F.length("context") + F.length("head")).cast("bigint").alias("loss_start"),
            F.when(F.col("learn"), F.length("reply")).otherwise(0).cast("bigint").alias("loss_chars"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    parts = F.filter(F.split(text, "</s>"), lambda p: p != "")
    body = lambda p: F.split(F.substr(p, F.lit(len(OPEN) + 1)), r"\[/?INST\]")
    return F.transform(parts, lambda p: F.struct(
        unescaped(body(p)[0]).alias("role"), unescaped(body(p)[1]).alias("text")
    ))


def conversation_digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``id_col, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. Turns come
    from the last example, which has all of them; learned texts from every example's span.
    """
    learned = unescaped(F.substr("text", F.col("loss_start").cast("int") + 1, F.col("loss_chars").cast("int")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        examples.select(id_col, "example", "text", learned.alias("learned"))
        .groupBy(id_col)
        .agg(
            F.max_by("text", "example").alias("whole"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "learned"))), lambda e: e["learned"]), "").alias("learned"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(id_col, read_turns(F.col("whole")).alias("turns"), "learned", "formatted_chars")
        .select(
            id_col,
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
