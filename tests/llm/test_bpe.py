import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from bandwatch.llm import bpe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's they'll WE'RE ''s",
    "a  b \n\n c\t d\x1c\x85  ",
    "x<|endoftext|> y <|endoftext|><|endoftext|><|endoftext",
    "naïve 日本語 😀👍🏽 𝒜𝟙 ½² \x00�",
    "letters of a later Unicode: a࢏'s a\U00010940's 1\U00011de0's",
    *(char * n for char in "a0.=\n" for n in (2, 3, 5, 7, 33, 200)),
    "ab" * 30_000,
    generate_text(1, 50_000),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


def test_encode_matches_reference_tokenizer_and_round_trips(spark, library, vocabulary):
    rng = random.Random(0)
    unspaced_texts = [
        library.decode(rng.sample(range(50_256), 40)).replace(" ", "")
        for _ in range(500)
    ]
    all_tokens_text = "\n".join(
        library.decode_batch([[token_id] for token_id in range(50_256)])
    )
    texts = [*EDGE_CASE_TEXTS, *unspaced_texts, all_tokens_text]
    encoded = bpe.encode(documents(spark, enumerate(texts)), vocabulary)
    for row in bpe.decode(encoded, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert (
            row.token_ids == library.encode(text, add_special_tokens=False).ids
        ), text[:80]
        assert (row.n_tokens, row.text) == (len(row.token_ids), text)


def test_cache_eviction_does_not_change_token_ids(
    spark, library, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 100)
    text = generate_text(2, 1_000)
    (row,) = bpe.encode(documents(spark, [(1, text)]), vocabulary).collect()
    assert row.token_ids == library.encode(text, add_special_tokens=False).ids


def test_packed_encoding_round_trips_duplicate_rows_with_null_doc_ids(
    spark, library, vocabulary
):
    docs = with_conflicting_columns(documents(spark, [(None, "héllo wörld")] * 2))
    result = bpe.decode(bpe.encode(docs, vocabulary, packed=True), vocabulary).collect()
    assert_conflicting_columns_preserved(result)
    ids = library.encode("héllo wörld").ids
    packed = struct.pack(f"<{len(ids)}I", *ids)
    assert [(row.text, row.token_ids) for row in result] == [
        ("héllo wörld", packed)
    ] * 2


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, library, vocabulary
):
    rng = random.Random(1)
    id_sequences = [
        [],
        [50_256, 99_999, 65],
        *(rng.choices(range(300), k=9) for _ in range(300)),
    ]
    df = spark.createDataFrame(
        [[ids] for ids in [*id_sequences, None, [-1, None]]], "token_ids ARRAY<INT>"
    )
    texts = [row.text for row in bpe.decode(df, vocabulary).collect()]
    assert texts == [
        *library.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
    ]


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
