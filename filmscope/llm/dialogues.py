"""Chat formatting with every participant in turn as the assistant.

A dialogue with several speakers gives one training text per speaker: that speaker's turns
become the assistant's and are trained on, the others become users with names.  Turns of the
role ``system`` set the scene in every rendering and are nobody's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: Turns whose lengths are summed in one window; longer dialogues spread over several.
TURNS_TOGETHER = 256


def perspectives(turns: DataFrame) -> DataFrame:
    """Every turn of every dialogue, rendered once for each participant.

    Takes conv_id, turn, role and text; other columns play no part.  Returns a row for each
    turn and ``participant``: ``role`` (assistant, user or system), ``name`` of a user,
    ``segment`` (the turn as text) and ``start``, its offset in the dialogue in characters.
    The segments of a participant's dialogue in order of ``start`` make up the training text.
    ``train_from`` and ``train_to`` span what the loss covers; they are NULL for others' turns.

    Turns stay rows, so a dialogue of any length spreads over tasks.  Turns with the same number
    follow each other in order of role and text, turns without one come first, and repeated rows
    are repeated turns.  A NULL text is empty.  A turn without a role is a user named
    ``unknown``, who has no perspective; nor has a dialogue that only such or system turns make
    up.  Turns without conv_id form one dialogue.  Markers within a text or a name are broken up, and
    a name takes one line, so neither can pass for a turn of somebody else.
    """
    harmless = lambda text: F.regexp_replace(text, r"<\|im_(start|end)\|>", "< |im_$1| >")
    said = harmless(F.coalesce("text", F.lit("")))
    turns = turns.select(
        F.col("conv_id").alias("dialogue"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.col("role").isNotNull().alias("known"),
        said.alias("said"),
        F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-(2**62))).alias("stretch"),
    )
    speakers = (
        turns.where(F.col("known") & (F.col("speaker") != "system"))
        .select(F.col("dialogue").alias("conv_id"), F.col("speaker").alias("participant"))
        .distinct()
    )
    own, scene = F.col("known") & (F.col("speaker") == F.col("participant")), F.col("speaker") == "system"
    role = F.when(own, "assistant").when(scene, "system").otherwise("user")
    name = F.when(~own & ~scene, F.regexp_replace(harmless(F.col("speaker")), r"\s*\R\s*", " "))
    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    rendered = turns.join(speakers, F.col("dialogue").eqNullSafe(F.col("conv_id"))).select(
        "conv_id",
        "participant",
        "turn",
        "stretch",
        "speaker",
        role.alias("role"),
        name.alias("name"),
        F.concat(head, "said", F.lit(CLOSE)).alias("segment"),
        F.length(head).alias("head"),
    )
    length = F.length("segment").cast("long")
    earlier = (Window.unboundedPreceding, -1)
    stretches = rendered.groupBy("conv_id", "participant", "stretch").agg(F.sum(length).alias("length"))
    whole = Window.partitionBy("conv_id", "participant").orderBy("stretch").rowsBetween(*earlier)
    starts = stretches.select(
        F.col("conv_id").alias("of"),
        F.col("participant").alias("by"),
        F.col("stretch").alias("at"),
        F.coalesce(F.sum("length").over(whole), F.lit(0)).alias("before"),
    )
    within = Window.partitionBy("conv_id", "participant", "stretch").orderBy("turn", "speaker", "segment")
    inner = F.coalesce(F.sum(length).over(within.rowsBetween(*earlier)), F.lit(0))
    trained = F.col("role") == "assistant"
    return (
        rendered.withColumn("inner", inner)
        .join(
            starts,
            F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("participant") == F.col("by")) & (F.col("stretch") == F.col("at")),
        )
        .withColumn("start", F.col("before") + F.col("inner"))
        .select(
            "conv_id",
            "participant",
            "turn",
            "role",
            "name",
            "segment",
            "start",
            F.when(trained, F.col("start") + F.col("head")).alias("train_from"),
            F.when(trained, F.col("start") + length - 1).alias("train_to"),
        )
    )
