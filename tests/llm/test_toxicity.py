"""Toxicity tests using synthetic toxic words that all start with "zork"."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bandwatch.llm import toxicity
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_segments(values: list[float], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
    if max(values, default=0) <= 0:
        return []
    i, j = max(
        spans, key=lambda span: (sum(values[span[0] : span[1]]), span[0] - span[1])
    )
    best_segment = offset + i, offset + j, sum(values[i:j])
    return [
        *brute_force_segments(values[:i], offset),
        best_segment,
        *brute_force_segments(values[j:], offset + j),
    ]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(0)

    def generate_toxic_words(count: int) -> str:
        return "".join(f" zork{rng.randrange(40)}" for _ in range(count))

    rows = [
        (n, generate_text(n, 60, 300) + generate_toxic_words(3 * (n % 5 == 0)))
        for n in range(400)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (999, 1)]
    labels_df = labels(
        spark, [*((n, int(n % 5 == 0)) for n in range(402)), *edge_case_labels]
    )
    return toxicity.fit(
        with_conflicting_columns(documents(spark, [*rows, (400, None), (401, "")])),
        labels_df,
    )


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3]), max_size=25))
def test_maximal_segments_match_brute_force(values):
    positions = [position for position, value in enumerate(values) if value > 0]
    segments = toxicity.find_maximal_segments(
        positions, [values[position] for position in positions], -1
    )
    assert segments == brute_force_segments(values)


def test_detects_all_toxic_passages_in_long_document(spark, model):
    passage = "zork1 w1 Zork2, zork3 w2 zork4 ZORK5 zork6"
    text = f"{generate_text(1, 100_000, 300)} {passage} {generate_text(2, 100_000, 300)} {passage}"
    (row,) = toxicity.score(documents(spark, [(1, text)]), model).collect()
    assert [detection[:2] for detection in row.toxic_passages] == [
        (100_000, 100_008),
        (200_008, 200_016),
    ]
    assert row.score > 0.9 and all(
        detection.p_value < 0.001 for detection in row.toxic_passages
    )


def test_same_passage_is_less_significant_in_longer_document(spark, model):
    docs_df = documents(
        spark, [(n, f"zork1 zork2 {generate_text(1, n, 300)}") for n in (10, 10_000)]
    )
    short_doc, long_doc = sorted(
        toxicity.score(docs_df, model, significance=1).collect()
    )
    assert short_doc.toxic_passages[0].p_value < long_doc.toxic_passages[0].p_value
    assert short_doc.score > long_doc.score


def test_handles_edge_case_rows_and_unseen_forms_of_known_stem(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, generate_text(7, 60, 300)),
        (3, "words never seen"),
    ]
    toxic_rows = [
        (4, "zorking zorked zorks"),
        (4, "zorking zorked zorks"),
        (None, "zork7 zork8 zork9"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + toxic_rows)
    ).withColumn("score", lit("mine"))
    scored_rows = toxicity.score(docs_df, model).collect()
    assert_conflicting_columns_preserved(scored_rows)
    assert [round(row.score) for row in scored_rows] == [0, 0, 0, 0, 1, 1, 1]
    assert toxicity.drop_toxic(docs_df, model).collect() == docs_df.collect()[:4]


def test_fit_ignores_neutral_words_in_toxic_near_duplicates(spark):
    distinct_toxic_rows = [(n, f"{generate_text(n, 40)} zork") for n in range(30)]
    near_duplicate_rows = [
        (n, f"{generate_text(0, 200)} zork variant{n}") for n in range(30, 130)
    ]
    clean_rows = [(n, generate_text(n, 40)) for n in range(130, 500)]
    labels_df = labels(spark, ((n, int(n < 130)) for n in range(500)))
    fitted_model = toxicity.fit(
        documents(spark, distinct_toxic_rows + near_duplicate_rows + clean_rows),
        labels_df,
    )
    assert set(fitted_model.log_odds) == {"zor*", "zork*", "zork"}


def test_fit_excludes_prefix_shared_with_clean_word(spark):
    endings = ["zork"] * 30 + ["zorro"] * 3 + [""] * 300
    docs_df = documents(
        spark,
        ((n, f"{generate_text(n, 40)} {ending}") for n, ending in enumerate(endings)),
    )
    fitted_model = toxicity.fit(
        docs_df, labels(spark, ((n, int(n < 30)) for n in range(333)))
    )
    assert set(fitted_model.log_odds) == {"zork*", "zork"}


@pytest.mark.parametrize("n_texts, terms", [(3, {"zor*", "zork*"}), (2, set())])
def test_fit_aggregates_stem_forms_with_sufficient_document_frequency(
    spark, n_texts, terms
):
    def make_text(n: int) -> str:
        forms = (
            f"zork{letter}{n}" for letter in "abcdefghijkl"[n::n_texts] if n < n_texts
        )
        return " ".join([generate_text(n, 40), *forms])

    docs_df = documents(spark, ((n, make_text(n)) for n in range(100)))
    fitted_model = toxicity.fit(
        docs_df, labels(spark, ((n, int(n < 20)) for n in range(100)))
    )
    assert set(fitted_model.log_odds) == terms


@pytest.mark.parametrize("given", [[], [(1, 0)]])
def test_model_fitted_without_toxic_examples_drops_nothing(spark, given):
    docs_df = documents(spark, [(1, "zork1 zork2")])
    empty_model = toxicity.fit(docs_df, labels(spark, given))
    assert toxicity.drop_toxic(docs_df, empty_model).count() == 1
    assert toxicity.score(documents(spark, []), empty_model).collect() == []
