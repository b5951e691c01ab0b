"""Integration tests that run the query plans on the sample corpus."""

import hashlib
import os
import re
import struct
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bandwatch.llm import plans, toxicity
from bandwatch.llm.definitions import load_sql_definition
from tests.comparing import assert_same_table
from tests.llm.corpora import tokenize_words


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    "name, table", [("warc_round_trip", "pages"), ("substring_dedup", "documents")]
)
def test_plans_match_reference_sql(spark, sample_dir, name, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    assert_same_table(getattr(plans, name)(spark, sample_dir).toArrow(), expected)


def test_bpe_round_trip(spark, sample_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
            )
        )
    assert sorted(plans.bpe_round_trip(spark, sample_dir).collect()) == expected


def test_license_scan(spark, sample_dir, texts):
    labels = dict(zip(plans.BASE_PHRASES, ("cc-by", "gpl", "reserved")))
    result = plans.license_scan(spark, sample_dir).collect()
    assert len(result) == len(texts) and any(
        row.labels != row.base_labels for row in result
    )
    for row in result:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 3)
        )
        matches = {start: labels[ngram] for start, ngram in ngrams if ngram in labels}
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))


def test_benchmark_leaks(spark, sample_dir, texts):
    items = [
        " ".join(tokenize_words(x))
        for x in read_column_by_id(sample_dir, "benchmark", "text").values()
    ]
    normalized = {
        doc_id: " ".join(tokenize_words(text)) for doc_id, text in texts.items()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }
    result = plans.benchmark_leaks(spark, sample_dir).collect()
    assert len(result) == len(texts)
    assert exact_match_ids and exact_match_ids == {
        row.doc_id for row in result if row.distance == 0
    }


def test_toxicity_precision_and_recall_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = read_column_by_id(data_dir, "labels", "toxic")
    scores = plans.toxicity_scores(spark, data_dir).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.85


def test_toxicity_model_generalizes_from_small_training_set(spark, sample_dir):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        plans.read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    held_out_df = docs_df.join(
        plans.read_table(spark, sample_dir, "documents"), "text", "anti"
    )
    scored_df = toxicity.score(
        held_out_df.join(labels_df, "doc_id"),
        plans.train_toxicity_model(spark, sample_dir),
    )
    predictions_df = scored_df.selectExpr("toxic", "int(score >= 0.5) AS rejected")
    rejection_rates = dict(predictions_df.groupBy("toxic").avg("rejected").collect())
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.02
