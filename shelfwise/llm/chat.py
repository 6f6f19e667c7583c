"""Chat transcripts as training text that can be read back without loss.

A turn is written as ``<s>[INST]role[/INST]text</s>``. Control strings inside a text are
escaped with a backslash after their first character, so that no reader takes them for
turns. The writer checks itself: it parses what it wrote with the grammar of the template
and compares the turns with the source. All of it runs inside Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A control string, as the template writes it or with the backslashes of an escape.
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?s>)"

#: One turn: its role and its text, both up to the next control string that is not escaped.
TURN = r"(?s)<s>\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def render(turns: Column) -> Column:
    """The turns (structs of role and text) in the template."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<s>[INST]"), escape(t["role"]), F.lit("[/INST]"), escape(t["text"]), F.lit("</s>"))), "")


def parse(formatted: Column) -> Column:
    """The turns a formatted conversation holds."""
    field = lambda group: F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group)), unescape)
    return F.transform(F.arrays_zip(field(1).alias("role"), field(2).alias("text")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row ``(conversation, formatted)`` for each conversation.

    Turns stand in order of ``turn``, null first, ties by role and text; repeated rows are
    repeated turns. A null role or text is written as empty. The job fails if a
    conversation does not come back as it was, rather than write it.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    row = F.struct(F.col(turn).alias("turn"), blank(role).alias("role"), blank(text).alias("text"))
    chats = turns.groupBy(F.col(conversation).alias("id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    chats = chats.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    source = F.col("turns")
    written = chats.withColumn("formatted", render(source))
    lost = F.raise_error(F.concat(F.lit("conversation does not survive formatting: "), F.col("id").cast("string"))).cast("string")
    return written.select(F.col("id").alias(conversation), F.when(parse(F.col("formatted")) == source, F.col("formatted")).otherwise(lost).alias("formatted"))


def read_chats(formatted: DataFrame, text: str = "formatted") -> DataFrame:
    """Add ``turns`` (role and text as they were) and ``loss_texts``, what a model is trained to write: the assistant's texts."""
    read = formatted.withColumn("turns", parse(F.col(text)))
    return read.withColumn("loss_texts", F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]))
