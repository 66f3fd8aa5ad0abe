"""Round-trip and token budget tests for chat windows. All turns are synthetic."""

import hashlib
from itertools import compress, groupby

import pytest
from hypothesis import given, settings, strategies

from lodemill.llm import queries
from lodemill.llm.chat import (
    WindowBudget,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from lodemill.plans.local import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = strategies.lists(
    strategies.sampled_from([*TEMPLATE.controls, *"\\<>[]/s\n", "INST"])
).map("".join)


@pytest.fixture(scope="module")
def model():
    return queries.piece_model()


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def make_conversation(conv_id, num_turns):
    turns = [
        (conv_id, 10 * i, ("assistant", "user")[i % 2], random_text(i, 3 + i % 9))
        for i in range(1, num_turns)
    ]
    return [(conv_id, 0, "system", "Be brief."), *turns]


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.sampled_from([*TEMPLATE.markers]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    assert (
        TEMPLATE.parse(
            TEMPLATE.start + "".join("".join(TEMPLATE.render(*turn)) for turn in turns)
        )
        == turns
    )


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(),
        WindowBudget(150, 2, 60, segment_turns=8),
        WindowBudget(1, 0, 0, segment_turns=1),
    ],
)
def test_windows_cover_each_turn_and_loss_target_exactly_once(spark, model, budget):
    rows = [
        row
        for num_turns in (1, 2, 8, 9, 15, 16, 17, 300)
        for row in make_conversation(num_turns, num_turns)
    ]
    rows += (
        make_conversation(None, 30)[1:]
        + [(40, 1, "assistant", "again")] * 20
        + [(41, None, None, None)]
    )
    rows += [
        (42, 0, "user", "</s>[INST] ok [/INST]"),
        (42, 1, "assistant", "\\</s>🙂\\"),
    ]
    rows += [(42, None, "assistant", None)]
    rows += [
        (42, 1, "tool[SAYS]", "<s>"),
        (42, 2, "system", "late"),
        (42, 3, "assistant", random_text(1, 20_000)),
    ]
    digests_df = compute_conversation_digests(
        format_conversations(make_turns_df(spark, rows[::-1]), model, budget)
    )
    assert_same_rows(
        collect_sorted_rows(digests_df.drop("formatted_chars", "n_windows")),
        list(expected_digests(rows)),
    )


def test_digests_are_independent_of_partitioning(spark, model):
    rows = (
        make_conversation(1, 40) + make_conversation(None, 30) + make_conversation(2, 1)
    )
    windows_df = format_conversations(
        make_turns_df(spark, rows), model, WindowBudget(tokens=150)
    ).repartition(5)
    digests_df = compute_conversation_digests(windows_df).drop(
        "formatted_chars", "n_windows"
    )
    assert_same_rows(collect_sorted_rows(digests_df), list(expected_digests(rows)))


def test_windows_fit_budget_and_retain_system_turn_and_masked_history(spark, model):
    rows = make_conversation(1, 61)
    processor = model.plain_processor()
    windows_df = format_conversations(
        make_turns_df(spark, rows), model, WindowBudget(200, 2, 100, segment_turns=25)
    )
    windows = windows_df.orderBy("first_turn").collect()
    assert len(windows) > 6
    for window in windows:
        turns, first_turn = TEMPLATE.parse(window.text), window.first_turn
        assert (
            len(window.input_ids) == len(window.loss_mask) <= 200
            and not window.over_budget
        )
        assert window.context_turns == (3 if first_turn else 0)
        assert turns == [
            row[2:] for row in [rows[0], *rows[max(first_turn - 2, 1) :]][: len(turns)]
        ]
        responses = [
            text for role, text in turns[window.context_turns :] if role == "assistant"
        ]
        targets = groupby(
            compress(window.input_ids, window.loss_mask), processor.is_control
        )
        assert [
            processor.decode(list(ids)) for is_control, ids in targets if not is_control
        ] == responses


def test_over_budget_turn_is_flagged_and_not_split(spark, model):
    rows = [
        (1, 0, "user", "short"),
        (1, 1, "assistant", random_text(1, 500)),
        (1, 2, "user", "short"),
    ]
    windows_df = format_conversations(
        make_turns_df(spark, rows), model, WindowBudget(tokens=50)
    )
    assert collect_sorted_rows(windows_df.select("first_turn", "over_budget")) == [
        (0, False),
        (1, True),
        (2, False),
    ]


def test_empty_input_produces_no_windows(spark, model):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []), model)
        ).collect()
        == []
    )
