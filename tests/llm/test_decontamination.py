import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bandwatch.llm.decontamination import (
    drop_leaks,
    flag_leaks,
    substring_distance,
    with_fragments,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id BIGINT, text STRING")


@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_substring_distance_matches_reference_implementation(pattern, text):
    assert substring_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0.1, 10_000), (0.25, 100), (0, 10_000)]
)
def test_matches_brute_force(spark, error_rate, block_chars):
    rng = random.Random(block_chars)

    def random_string(size: int) -> str:
        return "".join(rng.choices("abé", k=size))

    items = [random_string(size) for size in (9, 10, 19, 20, 31, 45, 70)]
    variants = [apply_random_edits(item, rng.randrange(9), rng) for item in items * 25]
    texts = [
        random_string(n % 3 * 9) + variant + random_string(n % 4)
        for n, variant in enumerate(variants)
    ]
    input_dfs = documents(spark, enumerate(texts)), make_benchmark_df(
        spark, enumerate(items)
    )
    for row in flag_leaks(*input_dfs, error_rate, block_chars).collect():
        distances = [
            (edit_distance(item, row.text, anywhere=True), n)
            for n, item in enumerate(items)
        ]
        assert row.leaks == sorted(
            x for x in distances if x[0] <= error_rate * len(items[x[1]])
        )


def test_detects_leaks_at_max_edit_distance(spark):
    # All characters are unique, so no item segment or half-segment can match by chance.
    rng = random.Random(0)
    unique_chars = map(chr, itertools.count(0x4E00))
    items = [
        "".join(itertools.islice(unique_chars, size)) for size in (10, 20, 35, 40, 59)
    ]
    texts = [apply_random_edits(item, len(item) // 10, rng) for item in items * 1_000]
    docs_df = documents(spark, enumerate(texts))
    assert (
        drop_leaks(docs_df, make_benchmark_df(spark, enumerate(items))).collect() == []
    )


def test_handles_edge_case_rows(spark):
    # Synthetic question, not taken from a real benchmark.
    question = "Which river runs through the old town of Examplia?"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (2, None),
            (3, " ?! "),
            (None, generate_text(5, 20)),
        ],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, question[:30]),
        (None, "other"),
        (3, question[:30]),
    ]
    leaked_rows = [
        (4, "WHICH river — runs\nthrough the “old” town of Exemplia"),
        (None, question),
        (5, f"{generate_text(1, 200_000)} {question}"),
        (6, generate_text(5, 20)),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + leaked_rows))
    result = drop_leaks(docs_df, benchmark_df).collect()
    assert_conflicting_columns_preserved(result)
    assert Counter(row[:2] for row in result) == Counter(clean_rows)
    leaks = {
        row.doc_id: row.leaks
        for row in flag_leaks(docs_df, benchmark_df).collect()
        if row.leaks
    }
    assert leaks == {4: [(1, 1)], None: [(0, 1)], 5: [(0, 1)], 6: [(0, None)]}


def test_fragments_detect_item_with_missing_middle_lines(spark):
    first = generate_text(1, 6)
    middle = generate_text(2, 30)
    last = generate_text(3, 6)
    benchmark_df = make_benchmark_df(
        spark, [(1, f"{first}\n{middle}\n{last}"), (2, None)]
    )
    docs_df = documents(
        spark, enumerate([f"a {first}\n{last} b", f"a {middle}", f"a {first} b"])
    )
    assert drop_leaks(docs_df, benchmark_df).count() == 3
    assert [
        row.doc_id
        for row in drop_leaks(docs_df, with_fragments(benchmark_df)).collect()
    ] == [2]


def test_handles_empty_inputs(spark):
    flagged_df = flag_leaks(documents(spark, [(1, "a")]), make_benchmark_df(spark, []))
    assert flagged_df.collect() == [(1, "a", [])]
    assert (
        drop_leaks(documents(spark, []), make_benchmark_df(spark, [(1, "a")])).collect()
        == []
    )
