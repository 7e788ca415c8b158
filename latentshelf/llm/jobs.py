"""Job entry points for the corpus operators. Each reads a Parquet table and saves its full output to a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latentshelf.llm import (
    bpe,
    language,
    licences,
    merkle,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    repeated_passages,
)
from latentshelf.llm.capture_index import merge_index, build_sorted_runs
from latentshelf.llm.vocabulary import Vocabulary
from latentshelf.llm.warc import write_archives
from latentshelf.sources.storage import Workspace, freeing_intermediates, load


@freeing_intermediates()
def index_archives(spark: SparkSession, archives: str, output_dir: str) -> DataFrame:
    """Save a single sorted `index` of the WARC captures in a directory, or in all directories matching a glob."""
    return Workspace(spark, output_dir).save(
        "index", merge_index(build_sorted_runs(spark, archives))
    )


def archive_pages(
    spark: SparkSession, pages: str, output_dir: str, time_column: str | None = None
) -> DataFrame:
    """Write pages to WARC files in a new `archives` directory and save their capture `index`."""
    archives_dir = Workspace(spark, output_dir).path("archives")
    write_archives(load(spark, pages), archives_dir, time_column)
    return index_archives(spark, archives_dir, output_dir)


def label_languages(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    labelled: str | None = None,
    max_training_rows: int = language.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Save `documents` with predicted languages, training on their own `lang` column or on a labelled table."""
    model = language.train_language_model(
        load(spark, labelled or documents), max_training_rows
    )
    return Workspace(spark, output_dir).save(
        "documents", language.identify_languages(load(spark, documents), model)
    )


@freeing_intermediates()
def deduplicate(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    shingle_words: int = near_duplicates.SHINGLE_WORDS,
    min_percent: int = near_duplicates.MIN_PERCENT,
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and save the result as `documents`."""
    deduplicated = near_duplicates.drop_near_duplicates(
        load(spark, documents), shingle_words, min_percent
    )
    return Workspace(spark, output_dir).save("documents", deduplicated)


@freeing_intermediates()
def cut_passages(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    min_bytes: int = repeated_passages.MIN_BYTES,
) -> DataFrame:
    """Remove passages duplicated from earlier documents and save `documents`, recording the removed spans."""
    cleaned = repeated_passages.remove_repeated_passages(
        load(spark, documents), min_bytes, whole_characters=True
    )
    texts = cleaned.withColumn("text", col("kept").cast("string")).drop("kept")
    return Workspace(spark, output_dir).save("documents", texts)


@freeing_intermediates()
def judge_documents(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    fence_width: float = quality.IQR_MULTIPLIER,
) -> DataFrame:
    """Check document quality against adaptive thresholds per language and source, and save the `verdicts`."""
    return Workspace(spark, output_dir).save(
        "verdicts", quality.judge_quality(load(spark, documents), fence_width)
    )


def find_licences(spark: SparkSession, documents: str, output_dir: str) -> DataFrame:
    """Detect licence notices in each document and save them as `licences`."""
    return Workspace(spark, output_dir).save(
        "licences", licences.scan_licences(load(spark, documents))
    )


def hide_personal_data(
    spark: SparkSession, documents: str, output_dir: str
) -> DataFrame:
    """Pseudonymize PII and save the result as `documents`. Requires a secret key in the session config."""
    if not spark.conf.get(pseudonyms.SECRET_KEY_CONF, None):
        raise RuntimeError(
            f"set {pseudonyms.SECRET_KEY_CONF}; without a secret anyone could undo the pseudonyms"
        )
    pseudonymized = pseudonyms.pseudonymize(
        load(spark, documents), pseudonyms.get_secret_key(spark)
    )
    return Workspace(spark, output_dir).save("documents", pseudonymized)


def fingerprint(spark: SparkSession, documents: str, output_dir: str) -> DataFrame:
    """Save each document's Merkle root, sections and paragraphs as `fingerprints`."""
    return Workspace(spark, output_dir).save(
        "fingerprints", merkle.fingerprint_documents(load(spark, documents))
    )


@freeing_intermediates()
def encode_documents(spark: SparkSession, documents: str, output_dir: str) -> DataFrame:
    """Encode each document with the tokenizer in TOKENIZER_DIR and save the token ids as `tokens`."""
    return Workspace(spark, output_dir).save(
        "tokens", bpe.encode(load(spark, documents), Vocabulary())
    )


def decode_documents(spark: SparkSession, tokens: str, output_dir: str) -> DataFrame:
    """Decode a table of token ids and save the result as `documents`."""
    return Workspace(spark, output_dir).save(
        "documents", bpe.decode(load(spark, tokens), Vocabulary())
    )


def pack(
    spark: SparkSession,
    documents: str,
    output_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into cost-balanced training sequences and save the result as `pieces`."""
    pieces = packing.pack_documents(load(spark, documents), Vocabulary(), capacity)
    return Workspace(spark, output_dir).save("pieces", pieces)
