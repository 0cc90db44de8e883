"""Formatting pairs of chosen and rejected conversations for preference training.

The turns that both conversations begin with are rendered once, as the
prompt. What follows is rendered for each side as a completion, with a mask
that marks the text a model is trained on: what the assistant says and the
end-of-turn marker after it.

Turns are ordered by number, then role and text; a null role reads as
``user`` and a null text as empty. Repeated turns stay. A conversation that
only one side has is paired with no turns. Pairs that agree in every turn have
empty completions. Marker text inside a turn is broken up, so that it can't
end the turn. Turns without a pair id form one pair. Extra columns are ignored,
and empty tables give no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_OPEN, ROLE_CLOSE, TURN_END = "<|", "|>\n", "<|end|>\n"


def _conversations(turns: DataFrame, side: str) -> DataFrame:
    plain = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit(ROLE_OPEN), F.lit("< |")).alias("text"),
    )
    return (
        turns.groupBy("pair_id")
        .agg(F.sort_array(F.collect_list(plain)).alias("t"))
        .select("pair_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(side))
    )


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(ROLE_OPEN), turn["role"], F.lit(ROLE_CLOSE))


def _segments(turns: Column) -> Column:
    """Rendered text in order, as pieces that are trained on or masked."""

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(_opening(t), F.lit(False)),
        piece(F.concat(t["text"], F.lit(TURN_END)), t["role"] == "assistant"),
    )))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Training rows from two tables of turns (``pair_id``, ``turn``, ``role``, ``text``).

    Per pair: ``shared_turns``, ``prompt``, the two completions, and their
    segments, whose texts joined give the completion.
    """
    one, other = _conversations(chosen, "chosen"), _conversations(rejected, "rejected").withColumnRenamed("pair_id", "other_id")
    pairs = (
        one.join(other, F.col("pair_id").eqNullSafe(F.col("other_id")), "full")
        .withColumn("pair_id", F.coalesce("pair_id", "other_id"))
        .withColumns({side: F.coalesce(side, F.array().cast("array<struct<role:string,text:string>>")) for side in ("chosen", "rejected")})
    )
    # arrays_zip pads the shorter side with nulls, which differ from any turn.
    same = F.transform(F.arrays_zip("chosen", "rejected"), lambda p: p["chosen"].eqNullSafe(p["rejected"]))
    parted = pairs.withColumn(
        "shared_turns",
        F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size("chosen").cast("long")).cast("int"),
    )
    rest = {
        side: _segments(F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1))))
        for side in ("chosen", "rejected")
    }
    return parted.select(
        "pair_id", "shared_turns",
        _text(_segments(F.slice("chosen", F.lit(1), F.col("shared_turns")))).alias("prompt"),
        _text(rest["chosen"]).alias("chosen"),
        _text(rest["rejected"]).alias("rejected"),
        rest["chosen"].alias("chosen_segments"),
        rest["rejected"].alias("rejected_segments"),
    )
