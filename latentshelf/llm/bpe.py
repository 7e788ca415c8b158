"""Byte-pair encoding with a lookup table of distinct words, and decoding with a lookup table of token pieces.

A corpus has far fewer distinct words than word occurrences, so BPE merges run once per distinct word and the token
ids are joined back by position. A bounded set of the most frequent short words is broadcast. These cover most of
the text and include all the hot keys, so only occurrences of the remaining words are shuffled.

Word splitting and the broadcast joins operate on Arrow arrays inside the tasks. Exploding to one Spark row per word
and per token would cost several times as much as the rest of the job.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from latentshelf.kernels.arrays import to_lists
from latentshelf.llm import arrays
from latentshelf.llm.frames import (
    select_id_and_text,
    map_texts,
    materialize_and_clean_shuffle,
    slice_batches,
    slice_by_text_bytes,
)
from latentshelf.llm.vocabulary import Vocabulary, split_words
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.storage import drop_intermediates

MAX_BROADCAST_WORDS = 1 << 19
MAX_BROADCAST_WORD_BYTES = 24

_SLICE_BYTES = 4 << 20
_MAX_BUFFERED_WORDS = 1 << 19
_ITEMS_PER_STEP = 1 << 18
_TEXT_KEY = ["id", "text_hash"]
_WORD_END = -1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, flushing at `_MAX_BUFFERED_WORDS` distinct words."""
    words, counts = empty_buffer = pa.array([], pa.binary()), np.zeros(0, np.int64)
    for docs in slice_by_text_bytes(batches, _SLICE_BYTES):
        encoded = pa.concat_arrays(
            [words, split_words(docs["text"]).values]
        ).dictionary_encode()
        updated_counts = np.bincount(
            encoded.indices[len(words) :], minlength=len(encoded.dictionary)
        )
        updated_counts[: len(words)] += counts
        words, counts = encoded.dictionary, updated_counts
        if len(words) >= _MAX_BUFFERED_WORDS:
            yield pa.record_batch({"word": words, "n": counts})
            words, counts = empty_buffer
    yield pa.record_batch({"word": words, "n": counts})


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the corpus with its count `n` and token `ids`."""

    def add_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = vocabulary.word_encoder()
        for batch in batches:
            yield batch.append_column("ids", encode_words(batch["word"]))

    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word BINARY, n BIGINT"
    )
    counts = partial_counts.groupBy(col("word").cast("string").alias("word")).agg(
        F.sum("n").alias("n")
    )
    return counts.mapInArrow(add_ids, "word STRING, n BIGINT, ids ARRAY<INT>")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, matching the tokenizer without special tokens.

    Null or empty text produces no tokens. Duplicate rows and rows with a null or duplicate id are encoded
    independently. Other columns are ignored, and empty input gives an empty result. `max_broadcast_words` limits
    the broadcast size and does not affect the result.
    """
    texts = select_id_and_text(docs).withColumns(
        {"id": coalesce("doc_id", lit(0)), "text_hash": xxhash64("text")}
    )
    word_table = materialize_and_clean_shuffle(build_word_table(texts, vocabulary))
    short_words = word_table.filter(octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    common_words = short_words.filter(
        col("n") > _find_count_threshold(short_words, max_broadcast_words)
    )
    ranked_words = (
        common_words.withColumn("word", col("word").cast("binary"))
        .toArrow()
        .sort_by([("n", "descending")])
    )
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        ranked_words.drop_columns("n")
    )

    rare_words = map_texts(
        texts,
        lambda batch: _extract_rare_words(batch, common_words_bc.value),
        "rare ARRAY<BINARY>",
        _TEXT_KEY,
        _SLICE_BYTES,
    )
    occurrences = rare_words.select(
        *_TEXT_KEY, posexplode(col("rare").cast("array<string>")).alias("place", "word")
    )
    delimited_ids = struct("place", array_append("ids", _WORD_END).alias("ids"))
    # A text's rare words are spread across partitions, so map-side aggregation would only increase the shuffle size.
    by_text = (
        join_dimension(occurrences, word_table, "word")
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
    )
    rare_ids = materialize_and_clean_shuffle(
        by_text.agg(
            flatten(sort_array(collect_set(delimited_ids)).getField("ids")).alias(
                "rare"
            )
        )
    )
    drop_intermediates(word_table)

    keep_columns = ["doc_id", *_TEXT_KEY]
    added_ddl = "n_words BIGINT, numbers BINARY"
    indexed_texts = map_texts(
        texts,
        lambda batch: _encode_word_indices(batch, common_words_bc.value),
        added_ddl,
        keep_columns,
        _SLICE_BYTES,
    )
    joined = join_dimension(indexed_texts, rare_ids, _TEXT_KEY, "left")
    return joined.mapInArrow(
        lambda batches: _assemble_ids(batches, common_words_bc.value),
        "doc_id BIGINT, ids ARRAY<INT>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's token `ids` with the decoded `text`, using a broadcast lookup of vocabulary pieces.

    Special tokens are decoded literally, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. A null
    or empty list decodes to an empty string. An existing `text` column is replaced and other columns pass through.
    """
    pieces_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    def count_ids(batch: pa.RecordBatch) -> np.ndarray:
        return np.asarray(pc.list_value_length(batch["ids"]).fill_null(0))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(
            batches, lambda batch: count_ids(batch) + 1, _ITEMS_PER_STEP
        ):
            piece_indices = pc.index_in(rows["ids"].flatten(), pieces_bc.value["id"])
            data, bounds = arrays.flat_bytes(
                pieces_bc.value["piece"].take(piece_indices)
            )
            texts = arrays.to_binary(
                data, np.diff(bounds[np.cumsum(count_ids(rows))], prepend=0)
            )
            yield rows.drop_columns("ids").append_column(
                "text", pa.array(arrays.to_strings(texts))
            )

    schema = StructType(
        [*encoded.drop("ids", "text").schema, StructField("text", StringType())]
    )
    return encoded.drop("text").mapInArrow(decode_batches, schema)


def _find_count_threshold(word_table: DataFrame, n_words: int) -> int:
    """Return the lowest count that at most `n_words` words exceed. An N-word corpus has under sqrt(2N) distinct counts."""
    for count, words_with_count in sorted(
        word_table.groupBy("n").count().collect(), reverse=True
    ):
        n_words -= words_with_count
        if n_words < 0:
            return count
    return 0


def _extract_rare_words(
    docs: pa.RecordBatch, common_words: pa.Table
) -> dict[str, pa.Array]:
    words = split_words(docs["text"])
    is_rare = ~np.asarray(pc.is_in(words.values, common_words["word"]))
    return {
        "rare": to_lists(
            arrays.sum_by_text(is_rare, np.asarray(words.offsets)),
            words.values.filter(is_rare),
        )
    }


def _encode_word_indices(
    docs: pa.RecordBatch, common_words: pa.Table
) -> dict[str, Sequence]:
    """Dictionary-encode each text as 1-based indices into `common_words`, using 0 for rare words.

    Splitting the indices into byte planes and compressing them roughly halves the shuffle size compared with text.
    """
    words = split_words(docs["text"])
    compress = zstandard.ZstdCompressor(1).compress
    word_indices = (
        np.asarray(pc.index_in(words.values, common_words["word"]).fill_null(-1), "<i4")
        + 1
    )
    planes = word_indices.view(np.uint8).reshape(-1, 4)
    bounds = np.asarray(words.offsets)
    compressed = [
        compress(doc_planes.T.tobytes())
        for doc_planes in np.split(planes, bounds[1:-1])
    ]
    return {"n_words": np.diff(bounds), "numbers": compressed}


def _assemble_ids(
    batches: Iterable[pa.RecordBatch], common_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Look up the token ids of common words and interleave them with those of rare words, in text order."""
    common_ids = common_words["ids"].combine_chunks()
    decompress = zstandard.ZstdDecompressor().decompress
    for docs in slice_batches(
        batches, lambda batch: np.asarray(batch["n_words"]) + 1, _ITEMS_PER_STEP
    ):
        planes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
            for blob in docs["numbers"].to_pylist()
        ]
        word_indices = np.frombuffer(np.hstack(planes).T.tobytes(), "<i4")
        is_rare = word_indices == 0
        rare_ids = np.asarray(docs["rare"].flatten())
        matched_ids = common_ids.take(pa.array(word_indices - 1, mask=is_rare))
        lengths = np.array(matched_ids.value_lengths().fill_null(0))
        lengths[is_rare] = (
            np.diff(np.flatnonzero(rare_ids == _WORD_END), prepend=-1) - 1
        )
        from_rare_word = np.repeat(is_rare, lengths)
        ids = np.empty(len(from_rare_word), np.int32)
        ids[from_rare_word], ids[~from_rare_word] = (
            rare_ids[rare_ids != _WORD_END],
            matched_ids.flatten(),
        )
        n_ids = arrays.sum_by_text(lengths, np.append(0, np.cumsum(docs["n_words"])))
        yield pa.record_batch({"doc_id": docs["doc_id"], "ids": to_lists(n_ids, ids)})
