"""Quality filtering with adaptive thresholds per language and source.

Fixed cutoffs do not generalize: word length varies by language, and some sources are symbol-heavy. Each signal's
thresholds are instead derived from the interquartile range (IQR) of the document's language and source.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from latentshelf.llm import arrays, quantile_sketch
from latentshelf.llm.frames import (
    select_id_and_text,
    map_texts,
    materialize_and_clean_shuffle,
)
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.storage import drop_intermediates

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 200


class QualitySignal(NamedTuple):
    """A ratio of two count columns. `least_spread` is a floor on the IQR for nearly uniform groups."""

    part: str
    whole: str
    least_spread: float
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "word_chars", 0.01),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.06),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.08),
}

_COUNTS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, n_lines BIGINT, "
    "n_capitals BIGINT, n_non_letters BIGINT"
)
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# UTF-8 bytes to exclude from each character count.
_UNCOUNTED_BYTES = {
    "word_chars": string.whitespace.encode() + _UTF8_CONTINUATION_BYTES,
    "n_symbols": bytes(byte for byte in range(256) if byte not in SYMBOLS),
    "n_capitals": bytes(byte for byte in range(256) if not bytes([byte]).isupper()),
    "n_non_letters": (string.ascii_letters + string.whitespace).encode()
    + bytes(range(0x80, 0x100)),
}


def _repeated_word_mask(row_indices: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs more than once in the same document."""
    ngram_hashes = arrays.hash_windows(word_hashes, REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(
        row_indices[: len(ngram_hashes)] == row_indices[REPEAT_WINDOW_WORDS - 1 :]
    )
    keys = ngram_hashes[starts] + row_indices[starts].astype(np.uint64)
    order = np.argsort(keys)
    _, run_lengths = arrays.find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    mask = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        mask[repeated_starts + offset] = True
    return mask


def _compute_text_counts(docs: pa.RecordBatch) -> dict[str, np.ndarray | list[int]]:
    row_indices, word_hashes = arrays.hash_words(docs["text"])
    texts = docs["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_doc = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    return {
        "n_words": np.bincount(row_indices, minlength=len(docs)),
        "n_repeat_words": np.bincount(
            row_indices[_repeated_word_mask(row_indices, word_hashes)],
            minlength=len(docs),
        ),
        "n_lines": list(map(len, lines_per_doc)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        **{
            name: [len(text.translate(None, excluded)) for text in texts]
            for name, excluded in _UNCOUNTED_BYTES.items()
        },
    }


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `source` and the full-text counts used by the quality signals.

    Words are split on ASCII whitespace, and `word_chars` counts their characters. `n_dup_lines` counts non-blank
    lines that duplicate an earlier line. `n_repeat_words` counts words in an 8-gram that repeats within the text.
    """
    return map_texts(
        select_id_and_text(docs, "lang", "source"),
        _compute_text_counts,
        _COUNTS_SCHEMA,
        ["doc_id", "lang", "source"],
    )


def _create_signal_map(values: dict[str, Column]) -> Column:
    return create_map(
        *(column for name, value in values.items() for column in (lit(name), value))
    )


def _signal_values() -> Column:
    return _create_signal_map(
        {
            name: try_divide(signal.part, signal.whole)
            for name, signal in SIGNALS.items()
        }
    )


def sketch_signals(doc_stats: DataFrame) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal`. Sketches from separate batches can be unioned."""
    values = doc_stats.select(
        "lang", "source", explode(_signal_values()).alias("signal", "value")
    )
    return quantile_sketch.build_sketches(values, ["lang", "source", "signal"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute `low` and `high` thresholds per `lang`, `source` and `signal`, `iqr_multiplier` IQRs beyond the quartiles.

    Groups smaller than `min_documents` fall back to the merged sketch for their language, then for the corpus.
    """

    def estimate_quartiles(
        output_col: str, *keys: str, min_count: int = min_documents
    ) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(keyed_sketches, keys),
            keys,
            {"lower": 0.25, "upper": 0.75},
        )
        return estimates.select(
            *keys,
            when(col("n") >= min_count, struct("lower", "upper")).alias(output_col),
        )

    keyed_sketches = sketches.withColumn("language", _null_safe_join_key("lang"))
    group_quartiles = estimate_quartiles("own", "lang", "source", "language", "signal")
    joined = join_dimension(
        group_quartiles,
        estimate_quartiles("of_language", "language", "signal"),
        ["language", "signal"],
    )
    joined = join_dimension(
        joined, estimate_quartiles("of_corpus", "signal", min_count=0), "signal"
    )
    quartiles = coalesce("own", "of_language", "of_corpus")
    min_iqr = _create_signal_map(
        {name: lit(signal.least_spread) for name, signal in SIGNALS.items()}
    )[col("signal")]
    margin = iqr_multiplier * greatest(quartiles["upper"] - quartiles["lower"], min_iqr)
    is_two_sided = col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.may_be_too_low]
    )
    low = when(is_two_sided, quartiles["lower"] - margin).otherwise(0.0)
    return joined.select(
        "lang",
        "source",
        "signal",
        low.alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a join key that treats nulls as equal."""
    return to_json(struct(*columns))


def apply_thresholds(doc_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join documents to their group's thresholds and add `base_failed`, `kept` and `outliers` (out-of-range signals)."""
    limits = map_from_entries(collect_list(struct("signal", struct("low", "high"))))
    group_limits = thresholds.groupBy(
        _null_safe_join_key("lang", "source").alias("group")
    ).agg(limits.alias("limits"))
    joined = join_dimension(
        doc_stats.withColumn("group", _null_safe_join_key("lang", "source")),
        group_limits,
        "group",
        "left",
    )
    outliers = map_filter(
        _signal_values(),
        lambda name, value: ~value.between(
            col("limits")[name].low, col("limits")[name].high
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return joined.select(
        *doc_stats.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
        sort_array(map_keys(outliers)).alias("outliers"),
    )


def judge_quality(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute document statistics, fit thresholds on the corpus, and flag passing rows as `kept`. Text is never shuffled.

    Regardless of group, `base_failed` is set for under 20 words or over 30% repeated words, including null and empty
    texts. A null language or source forms its own group. Thresholds are inclusive. Every input row, including
    duplicates, is counted once and yields one output row. Other columns are ignored. Empty input returns no rows.
    """
    doc_stats = materialize_and_clean_shuffle(measure_documents(docs))
    sketches = materialize_and_clean_shuffle(sketch_signals(doc_stats))
    thresholds = materialize_and_clean_shuffle(
        compute_adaptive_thresholds(sketches, iqr_multiplier, min_documents)
    )
    drop_intermediates(sketches)
    return apply_thresholds(doc_stats, thresholds)
