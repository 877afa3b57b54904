"""Chat training texts from dialogues of several speakers, one from each speaker's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Speaks to everyone and is never the one to learn from.
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue once for every participant, who becomes the assistant.

    `turns` has conv_id, turn, role (the speaker) and text; other columns are ignored. The other participants become users
    who go by their names, and system turns stay as they are. Returns a row per dialogue and participant:
    conv_id, participant, n_turns, text, and trained, the places (start, end) of the characters that the
    participant says, end mark included.

    Turns come in order, those with the same number by speaker and text; repeated rows count once. A null text is
    empty, and a null role is the speaker "unknown". Rows without a conv_id belong to no dialogue and make one each.
    Marks inside a text are broken up by a blank. Dialogues of system turns alone have no participant and no row.
    """
    clean = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    speaker = F.coalesce("role", F.lit("unknown"))
    own = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    dialogues = turns.groupBy("conv_id", own.alias("alone")).agg(F.sort_array(F.collect_set(
        F.struct("turn", speaker.alias("speaker"), clean(F.col("text")).alias("text")))).alias("turns"))
    speakers = F.array_sort(F.array_distinct(F.transform("turns", lambda t: t["speaker"])))
    views = dialogues.withColumn("participant", F.explode(F.array_remove(speakers, SYSTEM)))

    def head(t: Column) -> Column:
        name = F.when(t["speaker"] == F.col("participant"), "assistant").when(t["speaker"] == SYSTEM, SYSTEM).otherwise(
            F.concat(F.lit("user name="), clean(t["speaker"])))
        return F.concat(F.lit(START), name, F.lit("\n"))

    parts = views.withColumn("parts", F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("said"), (t["speaker"] == F.col("participant")).alias("own"))))
    span = "struct<at:int,trained:array<struct<start:int,end:int>>>"

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["said"])
        new = F.when(part["own"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + 1).alias("at"), F.concat(done["trained"], new).alias("trained")).cast(span)

    return parts.select(
        "conv_id", "participant", F.size("parts").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["said"], F.lit("\n"))), "").alias("text"),
        F.aggregate("parts", F.struct(F.lit(0).alias("at"), F.array().alias("trained")).cast(span), place)["trained"].alias("trained"))


def conversation_perspectives(spark, sf_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
