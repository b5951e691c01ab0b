"""Pipeline tests on a synthetic corpus in which all toxic words start with "zork"."""

from collections import Counter

import pytest

import corpus_pipeline
from bandwatch.llm import bpe
from bandwatch.workspace import materialize
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ITEM = generate_text(1, 30)
FOOTER = generate_text(2, 10)
BODY = generate_text(3, 200)
LONG = generate_text(4, 100_000)


def with_metadata(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "made-up", text and len(text) or None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    examples = [
        (n, generate_text(100 + n, 40) + " zork zorks" * (n % 3 == 0))
        for n in range(150)
    ]
    tables = {
        "documents": (with_metadata(examples), DOCUMENTS_SCHEMA),
        "labels": (
            [(n, int(n % 3 == 0)) for n in range(150)],
            "doc_id BIGINT, toxic INT",
        ),
        "benchmark": ([(0, ITEM)], "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_processes_edge_case_rows(spark, corpus_dir):
    retained_rows = [(1, f"{BODY}\n{FOOTER}"), (6, None), (8, LONG), (None, FOOTER)]
    dirty_rows = [
        (0, "zork zorks zork"),
        retained_rows[0],
        (2, f"{FOOTER}!"),
        (3, f"{BODY} and a few more words"),
        (4, f"{generate_text(5, 50)} {ITEM}"),
        (5, f"its own line\n{FOOTER}"),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            with_metadata(retained_rows + dirty_rows), DOCUMENTS_SCHEMA
        )
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage[name] = sorted(
            row[0]
            for row in docs_df[["doc_id"]].exceptAll(output_df[["doc_id"]]).collect()
        )
        docs_df = output_df
    assert list(dropped_ids_by_stage.values()) == [[0], [2], [1, 3, 7], [4]]

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, corpus_dir)
    result = bpe.decode(tokens_df, bpe.Vocabulary.load()).collect()
    assert_conflicting_columns_preserved(result)
    expected = with_metadata([*retained_rows, (5, "its own line")])
    assert Counter((row.doc_id, row.text, row.n_chars) for row in result) == Counter(
        (doc_id, text or "", n_chars) for doc_id, text, *_, n_chars in expected
    )


def test_each_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), corpus_dir
            ).collect()
            == []
        )


def test_run_retains_clean_documents(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in result) == [n for n in range(150) if n % 3]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)
