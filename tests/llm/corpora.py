"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# Names that collide with operators' internal columns, plus some that need special quoting.
CONFLICTING_COLUMNS = (
    "text_id node line place start shard bucket kept toxic c0 count a.b `odd`".split()
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abé"
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def edit_distance(a: str, b: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from `a` to `b`, or to its closest substring if `anywhere`."""
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return min(row) if anywhere else row[-1]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    literals = [f"'{name}'" for name in CONFLICTING_COLUMNS]
    return rows.selectExpr("*", *literals).toDF(*rows.columns, *CONFLICTING_COLUMNS)


def assert_conflicting_columns_preserved(result: list) -> None:
    assert result and all(
        row[name] == name for row in result for name in CONFLICTING_COLUMNS
    )
