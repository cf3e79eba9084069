"""Format conversations as one training string each, with a loss mask.

    <|im_start|>role<|im_sep|>text<|im_sep|>next text of the same role<|im_end|>

Control strings inside texts and roles are escaped reversibly: ``<|`` becomes
``<~|``, ``<~|`` becomes ``<~~|`` and so on, so a text can never open a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(~*)\|", "<$1~|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(~*)~\|", "<$1|")


def _merged(turns: Column) -> Column:
    """Runs of turns with one role as structs of role and texts."""
    last = F.size(turns) - 1
    starts = F.filter(
        F.sequence(F.lit(0), last), lambda i: (i == 0) | ~F.get(turns, i)["role"].eqNullSafe(F.get(turns, i - 1)["role"])
    )
    return F.transform(
        F.arrays_zip(starts.alias("first"), F.concat(F.slice(starts, 2, F.size(starts)), F.array(last + 1)).alias("next")),
        lambda run: F.struct(
            F.get(turns, run["first"])["role"].alias("role"),
            F.transform(F.slice(turns, run["first"] + 1, run["next"] - run["first"]), lambda t: t["text"]).alias("texts"),
        ),
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    Turns are sorted by number (ties by role and text, nulls first), adjacent
    turns of one role are merged, and everything is joined with Spark
    expressions. Returns ``conv_id, formatted, segments``: the segments add up to
    ``formatted``, and those with ``loss`` set, the texts of ``trained_role``,
    are what a model is trained on. Null roles and texts count as empty.
    A conversation becomes one string, so it has to fit into one row.
    """
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    merged = sorted_turns.select("conv_id", _merged(F.col("turns")).alias("runs"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "runs",
            lambda run: F.concat(
                F.array(segment(F.concat(F.lit(START), run["role"]), no)),
                F.flatten(
                    F.transform(
                        run["texts"],
                        lambda t: F.array(segment(F.lit(SEPARATOR), no), segment(t, run["role"] == trained_role)),
                    )
                ),
                F.array(segment(F.lit(END), no)),
            ),
        )
    )
    return merged.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``role, text`` as they were given."""
    runs = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda x: x != "")
    parts = F.transform(runs, lambda run: F.split(F.substring(run, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>"))
    return F.flatten(
        F.transform(
            parts,
            lambda p: F.transform(
                F.slice(p, 2, F.size(p)),
                lambda t: F.struct(unescape(F.get(p, F.lit(0))).alias("role"), unescape(t).alias("text")),
            ),
        )
    )


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
