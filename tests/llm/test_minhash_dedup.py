import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bandwatch.llm.dart_minhash import WeightedSets, compute_dart_signatures
from bandwatch.llm.minhash_dedup import MinHashDeduplicator
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    documents,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)


def weights(text: str) -> Counter:
    words = tokenize_words(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return Counter({shingle: 1 + math.log(n) for shingle, n in counts.items()})


def brute_force(texts: list[str]) -> dict[int, int]:
    pairs = combinations(enumerate(map(weights, texts)), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if (a & b).total() / (a | b).total() >= 0.8
    ]
    return find_connected_components(range(len(texts)), edges)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate chains of edited texts with similarities above and below the threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + i, 150) + " chorus of five more words" * i
        for i in range(3)
    ]
    for variant_id in range(150):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 2, 4, 5])):
            words[rng.randrange(len(words))] = f"new{variant_id}"
        texts.append(" ".join(words))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("scale", [0.05, 1, 300])
def test_signature_collision_rate_approximates_weighted_jaccard(scale):
    a, b = np.random.default_rng(1).exponential(scale, (2, 40))
    elements = np.tile(np.arange(40, dtype=np.uint64), 2)
    sets = WeightedSets(elements, np.r_[a, b], np.array([0, 40, 40, 80]))
    signature_a, empty_signature, signature_b = compute_dart_signatures(sets, 3_000)
    assert (signature_a == signature_b).mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )
    assert signature_a.all() and not empty_signature.any()
    assert (compute_dart_signatures(sets.part(2, 3), 3_000) == signature_b).all()


@pytest.mark.parametrize("block_texts", [256, 4])
def test_matches_brute_force(spark, block_texts):
    texts = generate_near_duplicates(block_texts)
    docs_df = documents(spark, enumerate(texts))
    groups = MinHashDeduplicator(block_texts=block_texts).groups(docs_df).collect()
    expected = brute_force(texts)
    assert 10 < len(set(expected.values())) < 100
    assert {row.doc_id: row.group_id for row in groups} == expected
    assert all(row.kept == (row.doc_id == row.group_id) for row in groups)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 104).split()
    other_words = generate_text(2, 104).split()
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    groups_df = MinHashDeduplicator().groups(documents(spark, enumerate(texts)))
    assert [row.group_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 80)
    same_id_text = generate_text(2, 80)
    long_text = generate_text(3, 250_000)
    retained_rows = [
        (None, text),
        (None, text),
        (1, text),
        (3, None),
        (5, "?!"),
        (6, "..."),
        (7, "two words"),
        (9, long_text),
    ]
    duplicate_rows = [
        (1, text),
        (2, f"{text.upper()}!"),
        (4, ""),
        (8, "Two, words"),
        (10, f"{long_text} more"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *retained_rows,
                *duplicate_rows,
                (11, same_id_text),
                (11, f"{same_id_text} x"),
            ],
        )
    )
    result = MinHashDeduplicator().drop(docs_df).collect()
    assert_conflicting_columns_preserved(result)
    assert Counter(row[:2] for row in result if row.doc_id != 11) == Counter(
        retained_rows
    )
    assert sum(row.doc_id == 11 for row in result) == 1


def test_handles_empty_input(spark):
    assert MinHashDeduplicator().drop(documents(spark, [])).collect() == []
