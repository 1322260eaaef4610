"""Chat training examples from every participant's point of view.

A conversation between several parties gives one example per participant: that
speaker becomes the assistant, all others are users under their own names, and
only the assistant's words are to be learned. System messages stay what they are
and aren't a point of view.

Everything is DataFrame expressions. An example holds its whole conversation. A
caller whose model reads less can have long ones cut into parts by turn numbers;
each part then starts with the system messages of all earlier ones, and is an
example for those who speak in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.tables import table_path

SYSTEM = "system"
UNNAMED = "unknown"


def _escaped(text: Column) -> Column:
    """Text that can't be read as a mark: ``<|im_end|>`` gets a backslash after ``<``, or one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|im_(start|end)\|>", r"<\\$1|im_$2|>")


def _heading(speaker: Column, assistant: Column) -> Column:
    name = _escaped(F.regexp_replace(speaker, r"[\r\n]+", " "))
    role = F.when(speaker == SYSTEM, SYSTEM).when(speaker == assistant, "assistant").otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def _same(left: str, right: str) -> Column:
    """Whether the conversations in two struct columns are the same; a null id within the struct equals another."""
    return F.col(f"{left}.id").eqNullSafe(F.col(f"{right}.id")) & (F.col(f"{left}.alone") == F.col(f"{right}.alone"))


def rotate_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Render each conversation once per participant.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``assistant`` (the participant who speaks as the
    assistant), ``part``, ``n_turns`` (messages in the text), ``text`` and
    ``learn``: the half-open character ranges of the assistant's words and end
    marks within ``text``.

    Turns are in order of number, a null one last, ties by speaker and text. A
    null speaker is ``unknown``, a null text is empty, and rows equal in all
    four columns count once. A conversation of system messages only gives no
    row. A row with a null ``conv_id`` belongs to no other one, so it is a
    conversation of its own. Marks within messages and names get a backslash
    after their ``<``, and line breaks within names become spaces.

    ``part`` is 0 unless ``part_turns`` is given. Then every part spans so many
    turn numbers, begins with the system messages of earlier parts and gives a
    row for every participant with a turn in it.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)) if part_turns else F.lit(0)
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(UNNAMED)).alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).distinct()
    alone = F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(F.struct("turn", "speaker", "text")), 256)).otherwise("")
    said = said.select(F.struct(F.col("conv_id").alias("id"), alone.alias("alone")).alias("talk"), "turn", "speaker", _escaped(F.col("text")).alias("text"), part.cast("long").alias("part"))
    voices = said.where(F.col("speaker") != SYSTEM).select(
        F.col("talk").alias("voice_of"), F.col("part").alias("voice_in"), F.col("speaker").alias("assistant")
    ).distinct()
    lines = said.withColumn("here", F.lit(True))
    if part_turns:
        rules = said.where(F.col("speaker") == SYSTEM).select(F.col("talk").alias("rule_of"), F.col("part").alias("since"), "turn", "speaker", "text")
        later = voices.select(F.col("voice_of").alias("talk"), F.col("voice_in").alias("part")).distinct()
        carried = later.join(rules, _same("talk", "rule_of") & (F.col("since") < F.col("part")))
        lines = lines.unionByName(carried.select("talk", "turn", "speaker", "text", "part", F.lit(False).alias("here")))
    line = F.struct("here", F.col("turn").isNull().alias("unnumbered"), "turn", "speaker", "text")
    parts = lines.groupBy("talk", "part").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    views = parts.join(voices, _same("talk", "voice_of") & (F.col("part") == F.col("voice_in")))

    assistant, end = F.col("assistant"), F.lit("<|im_end|>")
    pieces = F.transform("lines", lambda m: F.struct(
        _heading(m["speaker"], assistant).alias("heading"), F.concat(m["text"], end).alias("words"), (m["speaker"] == assistant).alias("own"),
    ))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("learn"))

    def read(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["heading"])
        stop = start + F.length(piece["words"])
        own = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(piece["own"], F.concat(done["learn"], own)).otherwise(done["learn"]).alias("learn"))

    return views.withColumn("pieces", pieces).select(
        F.col("talk.id").alias("conv_id"), "assistant", "part", F.size("lines").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["heading"], p["words"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", nothing, read)["learn"].alias("learn"),
    )


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations from every participant's perspective."""
    return rotate_perspectives(spark.read.parquet(table_path(tables_dir, "conversations")))
