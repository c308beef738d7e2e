"""Formatting pairs of a chosen and a rejected conversation for preference training, all in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.frames import (
    evaluate_once,
    with_row_number,
    pack_columns,
    running_totals,
    unpack_columns,
)
from tracklake.operators.joins import lookup_join
from tracklake.scratch import broadcast_if_small, materialize

# What a pair's status is made from. Each holds for a pair if it holds for any of its parts.
VALIDATION_FLAGS = ("differs", "good_trains", "bad_trains", "forged")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening``, role, ``after_role``, text, ``closing``, ``separator``.

    The loss covers the text and the closing mark of turns by ``trained_role``. The default is the
    ChatML layout.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def render_turn(self, turn: Column) -> Column:
        return F.concat(
            self.header(turn), turn["text"], F.lit(self.closing + self.separator)
        )

    def render(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, self.render_turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """The spans of the rendered turns to train on: ``start`` and exclusive ``end``."""

        def spans(ends: Column) -> Column:
            def span(turn: Column, turn_end: Column) -> Column:
                end = turn_end - len(self.separator)
                start = end - len(self.closing) - F.length(turn["text"])
                is_trained = turn["role"] == self.trained_role
                return F.when(
                    is_trained, F.struct(start.alias("start"), end.alias("end"))
                )

            return F.array_compact(F.zip_with(turns, ends, span))

        lengths = F.transform(turns, lambda turn: F.length(self.render_turn(turn)))
        return evaluate_once(running_totals(lengths), spans)

    def is_forged(self, turn: Column) -> Column:
        """Whether a turn holds marks that would pass for the border of another turn."""
        marks = [mark for mark in (self.opening, self.closing) if mark.strip()]
        content = F.concat(turn["role"], turn["text"])
        return F.exists(F.lit(marks), lambda mark: content.contains(mark))


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    chosen: str = "chosen",
    rejected: str = "rejected",
) -> DataFrame:
    """Render two lists of turns, with ``role`` and ``text``, as one prompt and two completions.

    The ``n_prompt_turns`` leading turns that both share become the ``prompt``. The rest become
    ``chosen`` and ``rejected``, so that prompt and completion spell each whole conversation. With
    each goes a mask, ``chosen_mask`` or ``rejected_mask``, counted in its own code points.

    No row is dropped. Its ``status`` is ``ok``, or else ``identical`` if nothing differs,
    ``no_answer`` if a side has nothing to train on, or ``forged`` if a turn holds the template's
    own marks. A null list is empty, a null turn is skipped, a null text is empty and a null role
    is the template's unknown role. Repeated rows each keep their result, which replaces columns
    of the same names. No rows give no rows.
    """
    sides = pack_columns(
        pairs,
        good=_normalize_turns(F.col(chosen), template),
        bad=_normalize_turns(F.col(rejected), template),
    )
    return _render_pairs(_split_prompt(sides, template), template)


def format_turns(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: Sequence[str] = ("conv_id",),
    part_turns: int = 1024,
) -> DataFrame:
    """Like ``format_preferences``, for two tables of ``key``, ``turn``, ``role`` and ``text``.

    No row holds more than ``part_turns`` turns of a side. A longer pair comes in several rows,
    numbered by ``part`` from 0, whose prompts and completions spell the whole ones when joined in
    that order. Masks count within their row; the status is that of the whole pair.

    Repeated rows count once. Turns without a number come last, and those of one number are ordered
    by role and text. Rows with a null in the key belong to no pair and are left out. A side without
    rows is empty. Other columns are ignored, and no rows give no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    turns = _tag_side(chosen, key, is_good=True).union(
        _tag_side(rejected, key, is_good=False)
    )
    long_pairs = materialize(
        turns.groupBy("row").count().filter(F.col("count") > part_turns)
    )
    long_pairs = broadcast_if_small(long_pairs.drop("count"))
    short = lookup_join(turns, long_pairs, ["row"], "left_anti").withColumn(
        "part", F.expr("0L")
    )
    parted = _split_prompt(_collect_turns(short, template), template)
    if not long_pairs.isEmpty():
        long = lookup_join(turns, long_pairs, ["row"], "left_semi")
        parted = parted.unionByName(_split_prompt_chunked(long, template, part_turns))
    return _render_pairs(parted, template, part=F.col("part"))


def _tag_side(turns: DataFrame, key: Sequence[str], *, is_good: bool) -> DataFrame:
    return turns.dropna(subset=list(key)).select(
        F.struct(*key).alias("row"),
        F.lit(is_good).alias("is_good"),
        F.expr("struct(isnull(turn) AS unnumbered, turn, role, text) AS turn"),
    )


def _collect_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def in_order(wanted: str) -> Column:
        return _normalize_turns(
            F.expr(f"sort_array(collect_set(turn) FILTER (WHERE {wanted}))"), template
        )

    sides = in_order("is_good").alias("good"), in_order("NOT is_good").alias("bad")
    return turns.groupBy("row", "part").agg(*sides)


def _normalize_turns(turns: Column, template: ChatTemplate) -> Column:
    def filled(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(template.unknown_role))
        return F.struct(
            role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(F.array_compact(turns), filled), F.array())


def _split_prompt_chunked(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Cut long pairs by the places of their turns. The prompt ends in the first unequal part."""
    numbered = with_row_number(turns.distinct(), ["row", "is_good"], "turn", "place")
    cut = numbered.withColumn("part", F.expr(f"place DIV {part_turns}"))
    parts = materialize(_collect_turns(cut, template))
    forks = parts.filter("good != bad").groupBy("row").agg(F.min("part").alias("fork"))
    parted = _split_prompt(
        lookup_join(parts, forks, ["row"], "left"), template, past_fork="part > fork"
    )
    facts = parted.groupBy("row").agg(
        *(F.bool_or(fact).alias(fact) for fact in VALIDATION_FLAGS)
    )
    return lookup_join(parted.drop("fork", *VALIDATION_FLAGS), facts, ["row"])


def _split_prompt(
    sides: DataFrame, template: ChatTemplate, past_fork: str = "false"
) -> DataFrame:
    """Add the number of ``shared`` leading turns, the masks of the other turns, and the facts."""
    agreement = "array_append(zip_with(good, bad, (a, b) -> a <=> b), false)"
    shared = F.expr(f"IF({past_fork}, 0, int(array_position({agreement}, false)) - 1)")
    masks = {
        f"{side}_mask": template.loss_mask(_completion(side))
        for side in ("good", "bad")
    }
    facts = {
        "differs": F.expr("shared < greatest(size(good), size(bad))"),
        "good_trains": F.size("good_mask") > 0,
        "bad_trains": F.size("bad_mask") > 0,
        "forged": F.exists(F.concat("good", _completion("bad")), template.is_forged),
    }
    return sides.withColumn("shared", shared).withColumns(masks).withColumns(facts)


def _completion(side: str) -> Column:
    return F.slice(side, F.col("shared") + 1, F.size(side))


def _render_pairs(
    parted: DataFrame, template: ChatTemplate, **leading: Column
) -> DataFrame:
    status = (
        F.when(~F.col("differs"), "identical")
        .when(F.expr("NOT (good_trains AND bad_trains)"), "no_answer")
        .when(F.col("forged"), "forged")
        .otherwise("ok")
    )
    return unpack_columns(
        parted,
        **leading,
        n_prompt_turns=F.col("shared"),
        prompt=template.render(F.slice("good", 1, F.col("shared"))),
        chosen=template.render(_completion("good")),
        rejected=template.render(_completion("bad")),
        chosen_mask=F.col("good_mask"),
        rejected_mask=F.col("bad_mask"),
        status=status,
    )
