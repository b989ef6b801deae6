"""Chat formatting from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.session import run_dir

START, END = "<|im_start|>", "<|im_end|>"


def _safe(text: Column) -> Column:
    """Message text in which control marks are broken up, so it cannot open or close a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))


def _with_pieces(turns: DataFrame, most_turns: int) -> DataFrame:
    """Add ``piece``, which numbers runs of ``most_turns`` turns within a part, in the order of the dialogue.

    Only parts with more turns than that are ordered: by ranges that one task
    each can hold, whose sizes then tell at which rank a range begins.
    """
    spark = turns.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    crowded = stored(turns.groupBy("_conv", "part").count().filter(F.col("count") > most_turns)
                     .select(F.col("_conv").alias("_in"), F.col("part").alias("_at")), "crowded-parts")
    if crowded.isEmpty():
        return turns.withColumn("piece", F.lit(0).cast("long"))
    same = F.col("_conv").eqNullSafe(F.col("_in")) & (F.col("part") == F.col("_at"))
    order = ["_turn", "_speaker", "_text"]
    ranges = stored(
        turns.join(crowded, same, "left_semi").withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange("_conv", "part", *order, "_row").withColumn("_range", F.spark_partition_id()), "ordered-turns")
    before = Window.partitionBy("_conv", "part").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        ranges.groupBy("_conv", "part", "_range").count()
        .select(F.col("_conv").alias("_in"), F.col("part").alias("_at"), F.col("_range").alias("_of"),
                F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")), "range-starts")
    rank = F.row_number().over(Window.partitionBy("_conv", "part", "_range").orderBy(*order)) - 1
    pieces = (ranges.withColumn("_rank", rank).join(starts, same & (F.col("_range") == F.col("_of")))
              .withColumn("piece", F.floor((F.col("_start") + F.col("_rank")) / most_turns)))
    return (turns.join(crowded, same, "left_anti").withColumn("piece", F.lit(0).cast("long"))
            .unionByName(pieces.select(*turns.columns, "piece")))


def rotate_perspectives(turns: DataFrame, context_speakers: tuple[str, ...] = ("system",),
                        turns_per_part: int = 256, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render each dialogue once per participant, who speaks as the assistant.

    Everybody else is a user under their own name; ``context_speakers`` keep
    their role, give context and get no rendering of their own. Returns one row
    per conversation, speaker, part and piece: ``text``, and ``trained``, the spans
    (``start``, ``end`` in characters) of the speaker's own words and end marks
    to take the loss on. A part holds ``turns_per_part`` consecutive turn
    numbers and long dialogues go on in further parts. Where numbers repeat or
    are missing, a part has several pieces of at most ``turns_per_part`` turns.
    So no row holds more turns than that; joined in order of ``part`` and
    ``piece`` they give the whole dialogue.

    Turns come in order of turn number, then speaker, then text; repeated turns
    are all rendered, turns without a number come first in part -1. A null text
    is an empty message. A null or blank speaker is an unnamed user without a
    perspective. Rows without a conversation id form one conversation. An empty
    table gives no rows.
    """
    turns = turns.select(F.col(conversation_col).alias("_conv"), F.col(turn_col).alias("_turn"),
                         F.nullif(F.trim(F.col(speaker_col)), F.lit("")).alias("_speaker"),
                         _safe(F.col(text_col)).alias("_text"))
    part = F.coalesce(F.floor(F.col("_turn") / turns_per_part), F.lit(-1)).cast("long")
    parts = (_with_pieces(turns.withColumn("part", part), turns_per_part).groupBy("_conv", "part", "piece")
             .agg(F.sort_array(F.collect_list(F.struct("_turn", "_speaker", "_text"))).alias("_turns")))
    speakers = (turns.filter(F.col("_speaker").isNotNull() & ~F.col("_speaker").isin(*context_speakers))
                .select(F.col("_conv").alias("_of"), F.col("_speaker").alias("speaker")).distinct())
    views = parts.join(speakers, F.col("_conv").eqNullSafe(F.col("_of")))

    def header(turn: Column) -> Column:
        who = turn["_speaker"]
        return (F.when(who == F.col("speaker"), F.lit("assistant"))
                .when(who.isin(*context_speakers), who)
                .when(who.isNull(), F.lit("user"))
                .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_safe(who), r"\s+", "_"))))

    messages = F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit(START), header(t), F.lit("\n")).alias("head"),
        F.concat(t["_text"], F.lit(END)).alias("body"),
        F.coalesce(t["_speaker"] == F.col("speaker"), F.lit(False)).alias("own")))
    measured = F.transform("_messages", lambda m: F.struct(
        F.length(m["head"]).alias("head"), F.length(m["body"]).alias("body"), m["own"].alias("own")))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        "_lengths", F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda so_far, m: F.struct(
            (so_far["at"] + m["head"] + m["body"] + 1).alias("at"),
            F.when(m["own"], F.concat(so_far["spans"], F.array(F.struct(
                (so_far["at"] + m["head"]).alias("start"), (so_far["at"] + m["head"] + m["body"]).alias("end")))))
            .otherwise(so_far["spans"]).alias("spans")),
        lambda done: done["spans"])
    return (views.withColumn("_messages", messages).withColumn("_lengths", measured)
            .select(F.col("_conv").alias(conversation_col), "speaker", "part", "piece", F.size("_turns").alias("n_turns"),
                    F.concat(F.array_join(F.transform("_messages", lambda m: F.concat(m["head"], m["body"])), "\n"),
                             F.lit("\n")).alias("text"),
                    spans.alias("trained")))
