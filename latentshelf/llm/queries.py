"""Predefined corpus queries, each applying one operator to a full table with default settings."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    btrim,
    col,
    crc32,
    lit,
    sha2,
    size,
    to_json,
)

from latentshelf.llm import bpe
from latentshelf.llm.capture_index import merge_index, build_sorted_runs
from latentshelf.llm.language import (
    identify_languages,
    is_held_out,
    train_language_model,
)
from latentshelf.llm.licences import concat_labels, scan_licences
from latentshelf.llm.near_duplicates import find_near_duplicate_components
from latentshelf.llm.packing import pack_documents
from latentshelf.llm.pseudonyms import get_secret_key, pseudonymize
from latentshelf.llm.quality import judge_quality
from latentshelf.llm.repeated_passages import remove_repeated_passages
from latentshelf.llm.vocabulary import Vocabulary
from latentshelf.llm.warc import write_archives
from latentshelf.sources.files import TempFolder
from latentshelf.sources.storage import get_shared_folder
from latentshelf.sources.tables import table_path


def get_reference_sql(name: str) -> str:
    """Load the named DuckDB reference query, which covers only the output columns expressible in SQL."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def archived_captures(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `folder` (temporary by default) and return the merged capture index."""
    folder = folder or TempFolder(spark, get_shared_folder(spark)).path
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return merge_index(build_sorted_runs(spark, folder)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
        "capture_no",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    chunks = pack_documents(read_documents(spark, data_dir), Vocabulary())
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the count and first and last positions of base licence matches."""
    base_matches = F.filter("matches", lambda match: match.base)
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(col("matches")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the thresholds for its language and source."""
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token IDs and decoded text."""
    vocabulary = Vocabulary()
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(btrim(to_json("ids"), lit("[]")), 256),
        }
    )
    return (
        bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passages of at least 50 bytes duplicated from earlier documents, with a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using an 80% Jaccard threshold on five-word shingles."""
    return find_near_duplicate_components(read_documents(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document with the session's key and report the type and location of each PII value."""
    pseudonymized = pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"), get_secret_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("findings").cast("long").alias("n_findings"), "findings"
    )
