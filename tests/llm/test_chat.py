"""Tests for chat template formatting. All chat turns are synthetic."""

from random import Random

import pytest

from tallyworks.llm import queries
from tallyworks.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import make_df, physical_plan, collect_sorted_rows

SIMPLE_TEMPLATE = ChatTemplate(start="[", separator=":", end="]", trained_role="a")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


@pytest.mark.parametrize("spacing", [1, 1_700_000_000])
def test_prefix_deduplication_matches_brute_force_for_any_turn_numbering(
    scattered, spacing
):
    rng = Random(1)
    sizes = [*(rng.randint(1, 5) for _ in range(300)), 2_000]
    conversations = [
        tuple((rng.choice("ua"), rng.choice("xy")) for _ in range(size))
        for size in sizes
    ]
    conversations.append(conversations[-1][:1_500])
    rows = [
        (conv_id, 9_997 + conv_id % 3 + i * spacing, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    maximal = {
        conv
        for conv in conversations
        if not any(
            other != conv and other[: len(conv)] == conv for other in conversations
        )
    }
    texts = collect_sorted_rows(
        format_conversations(make_turns_df(scattered, rows), SIMPLE_TEMPLATE),
        "conv_id",
        "text",
    )
    assert len(texts) == len(actual := dict(texts))
    assert actual == {
        conversations.index(conv): "".join(f"[{role}:{text}]" for role, text in conv)
        for conv in maximal
    }


def test_trained_spans_cover_assistant_messages(spark):
    rows = [
        (1, 2, "user", "And?"),
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Yes"),
        (1, 3, "assistant", "No"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row.text.startswith(
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Yes<|im_end|>\n",
        "No<|im_end|>\n",
    ]


def test_handles_nulls_duplicates_ties_markers_and_long_texts(spark):
    rows = [
        (None, 0, "u", "lost"),
        *[(1, 0, "u", None), (1, None, None, "first")] * 2,
        (2, 0, "u", "one"),
        (2, 0, "u", "two"),
        (3, 0, "u", "x" * 2_000_000 + "]"),
        (4, 0, "u", "v:w"),
        (5, 0, "u:v", "w"),
    ]
    actual = collect_sorted_rows(
        format_conversations(make_turns_df(spark, rows), SIMPLE_TEMPLATE),
        "conv_id",
        "n_turns",
        "text",
        "has_markers",
    )
    assert actual.pop(1) in [
        (2, 2, "[u:one][u:two]", False),
        (2, 2, "[u:two][u:one]", False),
    ]
    assert actual == [
        (1, 2, "[unknown:first][u:]", False),
        (3, 1, "[u:" + "x" * 2_000_000 + "]]", True),
        (4, 1, "[u:v:w]", False),
        (5, 1, "[u:v:w]", False),
    ]
    assert format_conversations(make_turns_df(spark, [])).count() == 0


def test_formats_sample_data_without_python_udfs(spark, small_tables):
    result_df = queries.chat_texts(spark, small_tables)
    expected = run_corpus_sql(
        "SELECT conv_id, count(*) FROM conversations GROUP BY 1 ORDER BY 1",
        small_tables,
    )
    assert collect_sorted_rows(result_df, "conv_id", "n_turns") == expected
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
