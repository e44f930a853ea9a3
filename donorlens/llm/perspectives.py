"""Dialogues rendered for training, once from the view of each participant.

The participant in view speaks as the assistant, all others as named users; only the
assistant's words and its end marks are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus

TURNS_PER_PART, CONTEXT_TURNS = 512, 256
SYSTEM = "system"
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(turn: Column, speaker: Column) -> Column:
    """Each turn's header and content, and whether they are trained on."""
    own = F.coalesce(turn.role == speaker, F.lit(False))
    trained = own & turn.new
    header = (F.when(own, F.lit("<|assistant|>\n")).when(turn.role == SYSTEM, F.lit("<|system|>\n"))
              .otherwise(F.concat(F.lit("<|user:"), _plain(F.coalesce(turn.role, F.lit("unknown"))), F.lit("|>\n"))))
    return F.array(F.struct(header.alias("text"), F.lit(False).alias("trained")),
                   F.struct(F.concat(_plain(turn.text), F.lit(END)).alias("text"), trained.alias("trained")))


def _trained_spans(segments: str) -> Column:
    """(start, end) of the trained segments, in characters of the joined text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(so_far: Column, segment: Column) -> Column:
        end = so_far.at + F.length(segment.text)
        span = F.array(F.struct(so_far.at.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(segment.trained, F.concat(so_far.spans, span)).otherwise(so_far.spans).alias("spans"))

    return F.aggregate(segments, start, add, lambda so_far: so_far.spans)


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """conv_id, speaker, part, text and trained: one row per dialogue, participant and part.

    Participants are the roles of a dialogue other than system. Parts hold the turns
    numbered 0 to 511, 512 to 1023 and so on, so that a dialogue of any length fits. Each
    later part opens with what came before, which is read but not trained on again: the
    dialogue's first system message and the turns numbered up to 256 below the part's.
    Turns without a number come first, in part null. `trained` lists the character
    spans (start, end) to learn from. Repeated rows are rendered once, a null text as
    an empty one, a null role as an unknown user. Turns without a conv_id are left out.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    speakers = turns.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    opening = turns.where((F.col("role") == SYSTEM) & F.col("turn").isNotNull()).groupBy("conv_id").agg(
        F.min(F.struct("turn", "role", "text", F.lit(False).alias("new"))).alias("opening"))
    part = F.floor(F.col("turn") / turns_per_part)
    followed = F.pmod("turn", F.lit(turns_per_part)) >= turns_per_part - context_turns
    places = F.array(F.struct(part.alias("part"), F.lit(True).alias("new")), F.struct(F.when(followed, part + 1).alias("part"), F.lit(False).alias("new")))
    placed = turns.select("*", F.inline(places)).where(F.col("new") | F.col("part").isNotNull())
    parts = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text", "new"))).alias("turns"))
    parts = parts.where(F.exists("turns", lambda turn: turn.new)).join(opening, "conv_id", "left")
    earlier = F.col("opening.turn") < F.get("turns", F.lit(0)).turn
    whole = F.when(earlier, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns"))
    segments = F.flatten(F.transform(whole, lambda turn: _segments(turn, F.col("speaker"))))
    return parts.join(speakers, "conv_id").select("conv_id", "speaker", "part", segments.alias("segments")).select(
        "conv_id", "speaker", "part", F.array_join("segments.text", "").alias("text"),
        _trained_spans("segments").alias("trained"))


def rotated_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(corpus.read_table(spark, tables_dir, "conversations"))
