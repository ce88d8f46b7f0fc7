"""Test winnowing-based line deduplication against a brute-force lookup of every run of lines."""

import random

import pytest

from spindrift.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows, get_physical_plan


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[i].strip() for i in nonblank_indices[first : last + 1]
                )
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 12), (5, 1000), (1, 1)])
def test_removes_all_repeated_runs_and_preserves_other_lines(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "é",
        "cccccc",
        "ddddddd",
        "a long line of its own",
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    cleaned_df = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        brute_force_line_dedup(rows, min_lines, min_chars),
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    cases = [
        (1, "a\nb\nc", "a\nb\nc", []),
        (1, "a\nb\nc", "a\nb\nc", []),
        (2, "x\na\n\nb\nc\n\ny\na\nb", "x\n\ny\na\nb", [{"start": 1, "end": 5}]),
        (3, "a\nb\nc", "", [{"start": 0, "end": 3}]),
        (3, "other", "other", []),
        (None, "a\nb\nc", "a\nb\nc", []),
        (4, None, None, []),
        (5, "", "", []),
        (6, long_text, long_text, []),
        (7, f"head\n{long_text}\nfoot", "head\nfoot", [{"start": 1, "end": 20_001}]),
    ]
    input_df = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "removed_lines"
    )
    cleaned_df = remove_repeated_lines(input_df)
    expected = [(doc_id, text, spans) for doc_id, _, text, spans in cases]
    assert_rows(cleaned_df.select("doc_id", "text", "removed_lines"), expected)
    assert_clashing_columns_kept(cleaned_df)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
