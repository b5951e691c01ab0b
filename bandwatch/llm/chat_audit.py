"""Parse formatted conversations to verify that no turn was lost, altered or incorrectly masked."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from bandwatch.llm.batches import Columns, rows_to_columns, map_partitions
from bandwatch.llm.chat import parse_tagged, unescape_control_tokens


def audit_conversations(examples: DataFrame) -> DataFrame:
    """Compute counts and digests per conversation using only its default-template examples.

    `turns_sha256` covers role, LF, text, LF of each turn. `loss_chars` and `loss_sha256` cover the
    unescaped text under the loss mask. Digests are order-dependent, so all parts of a conversation
    are streamed through a single task, one part at a time.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            _audit_conversation(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        while rows := list(islice(audits, 1_000)):
            yield rows_to_columns(rows, 6)

    sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING,
                loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"""
    return map_partitions(
        sorted_examples.select("conv_id", "text", "spans"), audit_partition, schema
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_tagged(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["spans"]:
            if span["loss"]:
                text = unescape_control_tokens(
                    part["text"][span["content_start"] : span["content_stop"]]
                )
                loss_hash.update(text.encode())
                loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
