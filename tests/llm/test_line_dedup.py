import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, levenshtein

from bandwatch.llm import line_dedup
from bandwatch.llm.edit_distance import banded_distance
from bandwatch.llm.line_dedup import remove_repeated_lines
from tests.building import get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts: list[str], max_edits: int, min_chars: int) -> list[list[int]]:
    def is_duplicate(line: str, other: str) -> bool:
        if (
            min(len(line), len(other)) < min_chars
            or abs(len(line) - len(other)) > max_edits
        ):
            return line == other
        return edit_distance(line, other) <= max_edits

    seen, removed = [], []
    for text in texts:
        removed.append([])
        for line_number, line in enumerate(
            line.strip(" \t\r") for line in text.split("\n")
        ):
            if line and any(is_duplicate(line, other) for other in seen):
                removed[-1].append(line_number)
            seen.append(line)
    return removed


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_matches_capped_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    words = ["".join(rng.choices("abé😀", k=rng.randrange(90))) for _ in range(600)]
    pairs = [
        ("", ""),
        ("", "a"),
        ("ab", ""),
        *((w, apply_random_edits(w, rng.randrange(8), rng)) for w in words),
    ]
    distances_df = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        banded_distance(col("a"), col("b"), max_edits), levenshtein("a", "b")
    )
    assert all(
        banded == min(exact, max_edits + 1) for banded, exact in distances_df.collect()
    )


@pytest.mark.parametrize("max_edits, crowded_lines", [(1, 32), (2, 32), (2, 1), (3, 4)])
def test_matches_brute_force(spark, monkeypatch, max_edits, crowded_lines):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", crowded_lines)
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("abcdeé ", k=size)) for size in range(6, 40)]
    texts = [
        "\n".join(
            apply_random_edits(rng.choice(base_lines), rng.randrange(4), rng)
            for _ in range(5)
        )
        for _ in range(60)
    ]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), max_edits, min_chars=10
    )
    removed = [row.removed_lines for row in sorted(result_df.collect())]
    assert removed == brute_force(texts, max_edits, 10)


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough to be compared loosely"
    rows = [
        (None, line),
        (1, f"{line}\n\nshort"),
        (1, f"{line}\n\nshort"),
        (2, f"  {line}!!\r\n\nshort\nshorts\nown\nown"),
        (3, f"{line} now"),
        (4, line),
        (5, None),
        (6, ""),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(result)
    expected = [*rows[:3], (2, "\nshorts\nown"), rows[4], (4, ""), *rows[6:]]
    assert Counter(row[:2] for row in result) == Counter(expected)


def test_deduplicates_lines_across_documents_with_same_id(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "both\na"), (1, "both\nb")])
    ).collect()
    assert sorted(row.text for row in result) in (["a", "both\nb"], ["b", "both\na"])


def test_handles_very_long_lines_and_documents(spark):
    line = generate_text(1, 40_000)
    rows = [(1, line), (2, f"x{line}y"), (3, "\n".join(["again"] * 50_000))]
    result = sorted(remove_repeated_lines(documents(spark, rows)).collect())
    assert [row.text for row in result] == [line, "", "again"]


def test_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark, monkeypatch):
    plans = []
    original_materialize = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df, label: plans.append(get_physical_plan(df))
        or original_materialize(df, label),
    )
    result_df = remove_repeated_lines(documents(spark, []))
    assert result_df.collect() == []
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
