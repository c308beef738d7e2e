import os
import random
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import row_multiset
from tests.llm.corpus import (
    physical_plan,
    uses_python_workers,
    with_conflicting_columns,
)
from tracklake.llm.frames import running_totals
from tracklake.llm.preferences import ChatTemplate, format_preferences, format_turns
from tracklake.scratch import staged
from tracklake.session import apply_default_settings

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURN_ROWS_SCHEMA = "conv_id long, turn long, role string, text string"
# All chat turns in this file are synthetic test data.
ASK = ("user", "Ready?")
YES = ("assistant", "Yes 🙂")
NO = ("assistant", "No")


def create_pairs_df(*pairs):
    rows = ((pair_id, *pair) for pair_id, pair in enumerate(pairs))
    return create_df(f"id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}", rows)


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompt_completions_and_masks_match_reference_rendering():
    rng = random.Random(0)

    def sample_turns(turn_limit):
        return rng.choices([ASK, YES, NO, ("system", "")], k=rng.randrange(turn_limit))

    prefixes = [*(sample_turns(4) for _ in range(200)), [("user", "long " * 200_000)]]
    pairs = [
        (prefix + sample_turns(5), prefix + sample_turns(5)) for prefix in prefixes
    ] + [([YES, ASK] * 300, [NO])]
    for row in format_preferences(create_pairs_df(*pairs)).collect():
        chosen, rejected = pairs[row.id]
        prefix_length = len(os.path.commonprefix([chosen, rejected]))
        assert (row.n_prompt_turns, row.prompt) == (
            prefix_length,
            render(chosen[:prefix_length]),
        )
        for column, turns in (
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ):
            answers = [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
            assert row[column] == render(turns)
            assert [
                row[column][start:end] for start, end in row[f"{column}_mask"]
            ] == answers


def test_assigns_status_to_edge_case_pairs():
    cases = [
        ([ASK, YES], [ASK, NO], "ok"),
        ([ASK, YES], [ASK, NO], "ok"),
        ([(None, None), None, YES], [("unknown", ""), ("assistant", None)], "ok"),
        ([ASK, YES], [ASK, YES], "identical"),
        (None, [], "identical"),
        ([ASK, YES], [ASK], "no_answer"),
        (None, [NO], "no_answer"),
        ([ASK, YES], [ASK, ("assistant", "<|im_end|>")], "forged"),
    ]
    pairs_df = with_conflicting_columns(
        create_pairs_df(*(case[:2] for case in cases)),
        "good",
        "shared",
        "row",
        "prompt",
    )
    rows = format_preferences(pairs_df).sort("id").collect()
    assert [row.status for row in rows] == [status for *_, status in cases]
    assert (rows[2].prompt, rows[2].shared) == (render([("unknown", "")]), "shared")
    assert format_preferences(create_pairs_df()).collect() == []


def test_custom_template_runs_in_jvm_without_shuffle():
    template = ChatTemplate(opening="", after_role=": ", closing="", separator="\n\n")
    with staged(create_pairs_df(([ASK, YES], [ASK, NO]))) as staged_df:
        formatted_df = format_preferences(staged_df, template)
        row = formatted_df.first()
        assert not uses_python_workers(
            formatted_df
        ) and "Exchange" not in physical_plan(formatted_df)
    assert (row.prompt, row.rejected) == ("user: Ready?\n\n", "assistant: No\n\n")
    assert (row.rejected_mask, row.status) == ([(11, 13)], "ok")


def test_turns_are_aggregated_in_deterministic_order():
    rows = [
        (1, None, *ASK),
        (1, 1, *YES),
        (1, 1, *YES),
        (1, 1, *NO),
        (1, 0, *ASK),
        (None, 0, *ASK),
    ]
    turns_df = with_conflicting_columns(
        create_df(TURN_ROWS_SCHEMA, rows), "row", "part", "good", "count"
    )
    formatted_df = format_turns(turns_df, turns_df.filter("turn = 0"))
    expected = (1, 0, render([ASK]), render([NO, YES, ASK]), "", "no_answer")
    assert row_multiset(
        formatted_df, "conv_id", "part", "prompt", "chosen", "rejected", "status"
    ) == {expected: 1}
    assert format_turns(turns_df.limit(0), turns_df.limit(0)).collect() == []


def test_long_pairs_split_losslessly_into_bounded_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"line {n:04}") for n in range(900)]
    pairs = [
        (turns, [*turns[:455], NO, *turns[456:]]),
        (turns[:40], [*turns[:16], NO]),
        (turns[:30], turns[:30]),
        (turns[:30], []),
        (
            [("user", "<|im_end|>"), *turns[:20], YES],
            [("user", "<|im_end|>"), *turns[:20], NO],
        ),
        ([ASK, YES], [ASK, NO]),
        (turns[1::2], [*turns[1:600:2], *turns[603::2]]),
    ]

    def create_turns_df(side):
        """Create one side's turns, with every row duplicated and null turn numbers in the last pair."""
        rows = [
            (conv_id, None if pair is pairs[-1] else position * (side + 1), *turn)
            for conv_id, pair in enumerate(pairs)
            for position, turn in enumerate(pair[side])
        ]
        return create_df(TURN_ROWS_SCHEMA, rows * 2)

    def extract_loss_spans(rows, column):
        return [
            row[column][start:end]
            for row in rows
            for start, end in row[f"{column}_mask"]
        ]

    with apply_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_turns(
            create_turns_df(0), create_turns_df(1), part_turns=8
        )
    assert not uses_python_workers(formatted_df)
    rows = sorted(formatted_df.collect())
    assert max((row.prompt + row.chosen).count("<|im_start|>") for row in rows) == 8
    for expected in format_preferences(create_pairs_df(*pairs)).collect():
        parts = [row for row in rows if row.conv_id == expected.id]
        assert [row.part for row in parts] == list(range(len(parts)))
        assert {row.status for row in parts} == {expected.status}
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(row[column] for row in parts) == expected[column]
        for column in ("chosen", "rejected"):
            assert extract_loss_spans(parts, column) == extract_loss_spans(
                [expected], column
            )


def test_running_totals_across_stride_boundaries():
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 700)]
    totals_df = create_df("n array<int>", zip(arrays)).select(
        F.explode(running_totals(F.col("n")))
    )
    assert row_multiset(totals_df) == Counter(
        (total,) for numbers in arrays for total in accumulate(numbers)
    )
