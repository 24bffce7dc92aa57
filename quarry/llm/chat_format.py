"""Dialogues rendered once from each participant's point of view.

The participant whose turn it is to learn speaks as the assistant, all others are
users with their names, and the mask covers only the assistant's words. A dialogue
between several people thus gives one training text for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table

_END = "<|end|>\n"


def _render(turns: Column, speaker: Column, system: str) -> Column:
    """``text`` and ``trained``, the code-point spans of the speaker's words."""
    def step(state: Column, turn: Column) -> Column:
        own = turn["role"].eqNullSafe(speaker)
        head = (F.when(own, F.lit("<|assistant|>\n")).when(turn["role"] == system, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user|>"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"))))
        start = state["at"] + F.length(head)
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(_END)).alias("at"), F.concat(state["parts"], F.array(F.concat(head, turn["text"], F.lit(_END)))).alias("parts"),
                        F.when(own, F.concat(state["trained"], span)).otherwise(state["trained"]).alias("trained"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("trained"))
    return F.aggregate(turns, start, step, lambda s: F.struct(F.array_join(s["parts"], "").alias("text"), s["trained"].alias("trained")))


def rotate_perspectives(turns: DataFrame, system: str = "system", part_turns: int = 64) -> DataFrame:
    """One row per conversation, part and participant: ``conv_id``, ``part``,
    ``speaker``, ``text``, ``trained`` (spans to learn), ``n_turns``, ``carried``
    and ``start``.

    A part holds the turns numbered within ``part_turns`` of each other, so a
    conversation of any length is spread over many rows and tasks. Every part is
    rendered for all participants of the conversation, and begins with the
    instructions of earlier parts: its first ``carried`` characters. What follows
    them starts at character ``start`` of the whole rendering, which is these
    pieces joined by part.

    Turns go by number, then role and text; equal repeated turns count once. A
    null text is empty, a turn without a number comes first in part 0, and one
    without a role is by an unknown user, who is never the assistant. Turns of
    role ``system`` are instructions, not a participant's. Turns without a
    conversation id form no dialogue and are left out.
    """
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part")
    told = turns.where("conv_id is not null").select("conv_id", "role", part, turn.alias("said"))
    dialogues = told.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    instruction = F.when(F.col("role") == system, F.struct("part", "said"))
    whole = told.groupBy("conv_id").agg(F.collect_set(F.when(F.col("role") != system, F.col("role"))).alias("people"),
                                        F.array_sort(F.collect_set(instruction)).alias("instructions"))
    earlier = F.transform(F.filter("instructions", lambda i: i["part"] < F.col("part")), lambda i: i["said"])
    each = (dialogues.join(whole, "conv_id").withColumn("earlier", earlier).withColumn("speaker", F.explode("people"))
            .withColumn("out", _render(F.concat("earlier", "turns"), F.col("speaker"), system))
            .withColumn("carried", F.length(_render(F.col("earlier"), F.col("speaker"), system)["text"])))
    before = Window.partitionBy("conv_id", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("out.text") - F.col("carried")).over(before), F.lit(0))
    return each.select("conv_id", "part", "speaker", "out.text", "out.trained", F.size("turns").alias("n_turns"), "carried", start.alias("start"))


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
