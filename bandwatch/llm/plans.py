"""Plans that run each operator on a corpus directory, given `(spark, data_dir)`; see docs/corpus.md."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from bandwatch.llm import bpe, toxicity, warc
from bandwatch.llm.content_archive import ContentArchive
from bandwatch.llm.decontamination import flag_leaks
from bandwatch.llm.embedding_dedup import find_near_duplicate_vectors
from bandwatch.llm.licenses import scan_licenses
from bandwatch.llm.line_dedup import remove_repeated_lines
from bandwatch.llm.minhash_dedup import MinHashDeduplicator
from bandwatch.llm.substring_dedup import remove_repeated_spans
from bandwatch.workspace import materialize, new_temp_path

# License signatures that are always reported, even when nested in a longer match.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return expr("crc32(string(doc_id)) % 5 = 0")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus, holding out 20% of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit(_read_documents(spark, data_dir), train_labels)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, export them as WARC files with revisit records, and list the records."""
    temp_dir = new_temp_path(spark, "web-archive")
    page_id = warc.field(warc.PAGE_ID_HEADER).cast("long")
    archive = ContentArchive(spark, f"{temp_dir}/store")
    archive.add(warc.build_response_records(read_table(spark, data_dir, "pages")))
    archive.export(f"{temp_dir}/files", order=page_id)

    records = warc.read_warc(spark, f"{temp_dir}/files").select(
        page_id.alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        coalesce(warc.field("WARC-Refers-To"), warc.field("WARC-Record-ID")).alias(
            "holder"
        ),
    )
    records = materialize(records, "listing")
    responses = records.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS holder_page", "payload_bytes", "payload_digest"
    )
    return (
        records.select("page_id", "record_type", "holder")
        .join(responses, "holder", "left")
        .withColumn("refers_to", expr("if(record_type = 'revisit', holder_page, NULL)"))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(
        _read_documents(spark, data_dir), vocabulary, packed=True
    ).drop("text")
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    return toxicity.score(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and component within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its `BASE_PHRASES` matches."""
    base_detections = F.filter(
        "detections", lambda detection: detection["pattern"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(_read_documents(spark, data_dir))
        .withColumn("base", base_detections)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
            "license_score AS score",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the closest item for each."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_leaks(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS closest_item",
        "get(leaks, 0).distance AS distance",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words found in an earlier document, and hash the remaining text."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line from each document."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return (
        MinHashDeduplicator().groups(_read_documents(spark, data_dir)).drop("text_id")
    )
