"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
previous stage's full output. All stages except the last preserve their input columns. Null text is
treated as empty, all other columns are nullable, and empty input produces empty output.
Texts are never truncated, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from bandwatch.llm import bpe
from bandwatch.llm.decontamination import drop_leaks, with_fragments
from bandwatch.llm.grouping import temp_column_name
from bandwatch.llm.line_dedup import remove_repeated_lines
from bandwatch.llm.minhash_dedup import MinHashDeduplicator
from bandwatch.llm.plans import read_table, train_toxicity_model
from bandwatch.llm.toxicity import drop_toxic
from bandwatch.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the corpus's model flags. Only text is scored, so duplicates score the same."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    `n_chars` is updated to match the new text. Documents that were already blank or have a null id
    pass through unchanged, and duplicate rows get the same result.
    """
    removed_lines_col = temp_column_name()
    has_removed_lines = size(removed_lines_col) > 0
    deduplicated = remove_repeated_lines(docs, report=removed_lines_col)
    if "n_chars" in docs.columns:
        n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        deduplicated = deduplicated.withColumn("n_chars", n_chars)
    return deduplicated.filter(~has_removed_lines | col("text").rlike(r"\S")).drop(
        removed_lines_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, and all rows with null ids."""
    return MinHashDeduplicator().drop(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a fragment of one, matching on text only."""
    return drop_leaks(docs, with_fragments(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting those columns if they exist."""
    return bpe.encode(docs, bpe.Vocabulary.load()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
