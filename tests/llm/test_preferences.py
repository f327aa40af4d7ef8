"""All chat turns here are made up for the test."""

import re

from flightpulse.llm.preferences import ChatTemplate, format_preference_pairs
from tests.compare import assert_same_rows, get_explain_plan
from tests.frames import create_df

BRACKET_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", between=" ", trained_roles=("a",)
)


def create_turns_df(spark, chosen, rejected):
    rows = [("chosen", *row) for row in chosen] + [
        ("rejected", *row) for row in rejected
    ]
    invalid_version_rows = [
        (version, *row) for _, *row in rows[:1] for version in (None, "other")
    ]
    schema = "version string, conv_id long, turn long, role string, text string"
    return create_df(spark, schema, rows + invalid_version_rows)


def make_dialogue_rows(conv_id, *texts):
    return [(conv_id, turn, "ua"[turn % 2], text) for turn, text in enumerate(texts)]


def run_format_preferences(spark, chosen, rejected, **options):
    return format_preference_pairs(
        create_turns_df(spark, chosen, rejected), BRACKET_TEMPLATE, **options
    )


def extract_trained_spans(row, version):
    return [row[version][span.start : span.end] for span in row[f"{version}_mask"]]


def test_prompt_is_common_prefix_and_excludes_later_matching_turns(spark):
    chosen = make_dialogue_rows(1, "hi", "hello", "2+2?", "4 🙂", "sure?", "yes")
    rejected = make_dialogue_rows(1, "hi", "hello", "2+2?", "5", "sure?")
    [row] = run_format_preferences(spark, reversed(chosen), rejected).collect()
    assert (row.n_prompt_turns, row.prompt) == (3, "[u:hi] [a:hello] [u:2+2?] ")
    assert (row.chosen, row.rejected) == (
        "[a:4 🙂] [u:sure?] [a:yes] ",
        "[a:5] [u:sure?] ",
    )
    assert (
        extract_trained_spans(row, "chosen"),
        extract_trained_spans(row, "rejected"),
    ) == (["4 🙂]", "yes]"], ["5]"])


def test_default_template_uses_no_python_udfs_and_ignores_extra_columns(spark):
    versions = (
        [(1, 0, "user", "hi"), (1, 1, "assistant", reply)] for reply in ("hello", "no")
    )
    extra_columns = (
        "'other' AS digest",
        "7 AS chosen",
        "NULL AS page",
        "0 AS fork",
        "1 AS turns",
    )
    result = format_preference_pairs(
        create_turns_df(spark, *versions).selectExpr("*", *extra_columns)
    )
    [row] = result.collect()
    assert row.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert row.rejected == "<|im_start|>assistant\nno<|im_end|>\n"
    assert extract_trained_spans(row, "chosen") == ["hello<|im_end|>"]
    assert not re.search("Python|Pandas|Arrow", get_explain_plan(result))


def test_handles_identical_truncated_missing_and_malformed_versions(spark):
    null_rows = [(5, 0, None, None), (5, None, "u", "lost"), (None, 0, "u", "lost")]
    tied_rows = [(6, 0, "u", "b"), (6, 0, "u", "a"), (6, 0, "u", "a")]
    chosen = [
        *make_dialogue_rows(1, "q", "r"),
        *make_dialogue_rows(2, "q", "r"),
        *make_dialogue_rows(3, "q"),
        *null_rows,
        *tied_rows,
    ]
    rejected = [
        *make_dialogue_rows(1, "q", "r"),
        *make_dialogue_rows(2, "q"),
        (4, 0, "a", ""),
        *null_rows,
        tied_rows[0],
    ]
    assert_same_rows(
        run_format_preferences(spark, chosen, rejected).select(
            "conv_id", "prompt", "chosen", "rejected"
        ),
        [
            (1, "[u:q] [a:r] ", "", ""),
            (2, "[u:q] ", "[a:r] ", ""),
            (3, "", "[u:q] ", ""),
            (4, "", "", "[a:] "),
            (5, "[unknown:] ", "", ""),
            (6, "", "[u:a] [u:b] ", "[u:b] "),
        ],
    )


def test_concatenated_pages_match_unpaginated_conversation(spark):
    texts = [f"turn {turn}" for turn in range(11)] + ["x" * 3_000_000]
    versions = make_dialogue_rows(1, *texts), make_dialogue_rows(
        1, *texts[:5], "worse", *texts[6:9]
    )
    [unpaginated] = run_format_preferences(spark, *versions).collect()
    pages = (
        run_format_preferences(spark, *versions, page_turns=4).orderBy("page").collect()
    )
    assert [page.n_prompt_turns for page in pages] == [4, 1, 0]
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(page[column] for page in pages) == unpaginated[column]
    assert sum(
        (extract_trained_spans(page, "chosen") for page in pages), []
    ) == extract_trained_spans(unpaginated, "chosen")


def test_empty_input_returns_no_rows(spark):
    assert run_format_preferences(spark, [], []).collect() == []
