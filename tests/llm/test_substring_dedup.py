import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bandwatch.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from bandwatch.llm.suffix_automaton import SuffixAutomaton
from tests.building import get_physical_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LETTERS = st.text("abc", max_size=14)


def brute_force(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts with spans copied from earlier texts and a shared boilerplate phrase."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 60, 30)]
    for text_index in range(80):
        source = rng.choice(texts).split()
        start = rng.randrange(len(source))
        parts = [
            " ".join(source[start : start + rng.randrange(30)]),
            "the same stock phrase again",
        ]
        parts += [
            generate_text(1000 * seed + 2 * text_index + i, rng.randrange(12), 3)
            for i in range(2)
        ]
        texts.append(" ".join(rng.sample(parts, len(parts))))
    return [*texts, "la " * 40, "la " * 9, texts[3]]


@given(
    st.lists(st.tuples(st.integers(-2, 3), LETTERS), max_size=5),
    LETTERS,
    st.integers(-2, 4),
)
def test_matching_statistics(passages, text, before_doc_id):
    def to_tokens(letters: str) -> list[bytes]:
        return [letter.encode() for letter in letters]

    original = SuffixAutomaton.of(
        (doc_id, to_tokens(letters)) for doc_id, letters in passages
    )
    earlier_passages = [
        "",
        *(letters for doc_id, letters in passages if doc_id < before_doc_id),
    ]
    expected = [
        max(
            n
            for n in range(stop + 1)
            if any(text[stop - n : stop] in passage for passage in earlier_passages)
        )
        for stop in range(1, len(text) + 1)
    ]
    deserialized = SuffixAutomaton.from_bytes(original.to_bytes())
    assert (
        list(deserialized.matching_statistics(to_tokens(text), before_doc_id))
        == expected
    )


@pytest.mark.parametrize("window, shard_words", [(8, 100_000), (8, 60), (1, 100)])
def test_matches_brute_force(spark, window, shard_words):
    texts = generate_overlapping_texts(shard_words)
    result = sorted(
        remove_repeated_spans(
            documents(spark, enumerate(texts)), window, shard_words
        ).collect()
    )
    assert [row.text.split() for row in result] == brute_force(texts, window)
    assert [row.n_words for row in result] == [len(text.split()) for text in texts]
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in result)


def test_broadcasts_small_automata(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        find_repeated_spans(
            documents(spark, enumerate(generate_overlapping_texts(1))), 8
        )
    )


def test_matches_brute_force_without_broadcast(spark, no_broadcasts):
    texts = generate_overlapping_texts(2)
    result = sorted(
        remove_repeated_spans(documents(spark, enumerate(texts)), 8, 60).collect()
    )
    assert [row.text.split() for row in result] == brute_force(texts, 8)


def test_handles_edge_case_rows(spark):
    shared_text = generate_text(1, 50)
    other_text = generate_text(2, 60)
    long_text = generate_text(3, 150_000)
    truncated_text = shared_text.rpartition(" ")[0]
    unchanged_rows = [
        (None, shared_text),
        (-5, f"a  {shared_text}"),
        (3, f"{truncated_text} end"),
        (4, f"{other_text} {other_text}"),
        (4, f"{other_text} tie"),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, long_text),
    ]
    whitespace_variant = shared_text.replace(" ", "\t\x0b")
    changed_rows = [
        (2, f"é x\n{whitespace_variant}\n\nend "),
        (2, f"é x\n{whitespace_variant}\n\nend "),
        (9, f"{long_text} z"),
    ]
    docs_df = with_conflicting_columns(documents(spark, unchanged_rows + changed_rows))
    result = remove_repeated_spans(docs_df).collect()
    assert_conflicting_columns_preserved(result)
    expected = [*unchanged_rows, (2, "é x\nend "), (2, "é x\nend "), (9, "z")]
    assert Counter(row[:2] for row in result) == Counter(expected)
    assert {tuple(span) for row in result for span in row.removed_spans} == {
        (1, 51),
        (0, 150_000),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
