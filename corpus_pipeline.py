"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes its output as Parquet for the next stage to read. When rerun with the same output directory and
input documents, the job resumes after the last completed stage.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from latentshelf.llm.language import filter_by_language_score, train_language_model
from latentshelf.llm.near_duplicates import drop_near_duplicates
from latentshelf.llm.packing import pack_documents
from latentshelf.llm.pseudonyms import get_secret_key, pseudonymize
from latentshelf.llm.queries import read_documents
from latentshelf.llm.repeated_passages import remove_repeated_passages
from latentshelf.llm.vocabulary import Vocabulary
from latentshelf.session import start_session
from latentshelf.sources.files import fingerprint
from latentshelf.sources.storage import Workspace, drop_intermediates, materialize
from latentshelf.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, predict `lang`, and drop unclassified documents.

    Texts that are null, empty or contain no letters are dropped. If no document is labelled, the result is empty.
    """
    docs = docs.select(COLUMNS)
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% shingle similarity), keeping the first document in each cluster.

    All documents with blank text are retained.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document.

    Documents left blank by the removal are dropped. Null text is converted to an empty string.
    """
    deduplicated_df = remove_repeated_passages(
        docs.select(COLUMNS), whole_characters=True
    )
    text_col = col("kept").cast("string")
    cleaned_df = deduplicated_df.withColumns(
        {"text": text_col, "n_chars": length(text_col).cast("long")}
    )
    return cleaned_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S")).select(
        COLUMNS
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with length-preserving pseudonyms. No rows are dropped."""
    return pseudonymize(docs.select(COLUMNS), get_secret_key(spark)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 tokens.

    Returns one row per document chunk, with its token IDs and their CRC32 checksum.
    """
    return pack_documents(docs, Vocabulary()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, keeping only the final stage's output.

    Every stage ignores columns other than `COLUMNS` and returns an empty DataFrame for empty input.
    """
    docs = read_documents(spark, sf_dir)
    intermediates = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_intermediates(*intermediates)
        intermediates = [docs]
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages and save each output under its stage name in `output_dir`.

    Outputs from a previous run are reused if their inputs, including the secret key where it applies, are unchanged.
    """
    workspace, docs = Workspace(spark, output_dir), read_documents(spark, sf_dir)
    docs_fingerprint = fingerprint(spark, table_path(sf_dir, "documents"))
    key_digest = hashlib.pbkdf2_hmac(
        "sha256", get_secret_key(spark), docs_fingerprint.encode(), 100_000
    ).hex()
    inputs = {"documents": docs_fingerprint}
    for name, stage in STAGES:
        settings = {"key_check": key_digest} if stage is replace_personal_data else {}
        docs = workspace.stage(
            name, inputs | settings, lambda: stage(spark, docs, sf_dir)
        )
        inputs = {name: workspace.version(name)}
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run_pipeline(start_session(), arguments.data_dir, arguments.out)
