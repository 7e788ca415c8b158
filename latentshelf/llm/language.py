"""Language identification using a string kernel and kernel ridge regression (Ionescu, Popescu and Cahill, 2014).

The kernel counts the character n-grams, of all lengths up to a maximum, that two texts have in common, normalized
so that self-similarity is 1. The regression is restricted to the span of a few landmark texts
(the Nyström method), with one one-vs-rest output per language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from latentshelf.kernels.arrays import ArrowColumn
from latentshelf.llm import arrays
from latentshelf.llm.frames import (
    map_texts,
    materialize_and_clean_shuffle,
    slice_by_text_bytes,
)
from latentshelf.sources.storage import drop_intermediates

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_TRAINING_ROWS = 8_000
N_LANDMARKS = 256
RIDGE = 0.05
# Accept a prediction only if the top language scores at least as much as all others combined.
MIN_SCORE = 0.5

_NGRAM_HASH_BITS = 16
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_BATCH = 32
_TRAINING_TASKS = 8
_SAMPLE_HASH_RANGE = 1 << 40


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return a predicate that selects a deterministic 25% of ids as the holdout set for evaluation."""
    return (crc32(concat_ws("", doc_id)) % 4) == 2


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else ord(" ")


def presence_matrices(texts: ArrowColumn) -> Iterator[np.ndarray]:
    """Yield a boolean matrix of hashed n-gram presence per batch of texts. A text without letters has no n-grams.

    Texts are not truncated. Letters are lowercased, and each run of other characters collapses to one space.
    """
    for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
        padded = [
            f" {text} "
            for text in arrays.to_strings(
                texts[batch_start : batch_start + _TEXTS_PER_BATCH]
            )
        ]
        codes = arrays.map_characters("".join(padded), _letter_code, np.uint32)
        offsets = np.append(0, np.cumsum(list(map(len, padded))))
        is_letter = codes != ord(" ")
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        codes, ends = (
            codes[keep_mask],
            np.cumsum(arrays.sum_by_text(keep_mask, offsets)).tolist(),
        )
        spans = [
            (row, start, end)
            for row, (start, end) in enumerate(zip([0, *ends], ends))
            if end - start > 1
        ]

        presence = np.zeros((len(padded), 1 << _NGRAM_HASH_BITS), bool)
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + codes[shift:]) * _NGRAM_HASH_MULTIPLIER
            buckets = (hashes >> (32 - _NGRAM_HASH_BITS)).astype(np.intp)
            for row, start, end in spans:
                presence[row][buckets[start : max(start, end - shift)]] = True
        yield presence


def kernel_products(presence: np.ndarray, ngram_matrix: np.ndarray) -> np.ndarray:
    """Multiply L2-normalized presence rows by a matrix that has one row per n-gram."""
    ngram_counts = np.array([np.count_nonzero(row) for row in presence])
    return (presence.astype(np.float32) @ ngram_matrix) / np.sqrt(ngram_counts.clip(1))[
        :, None
    ]


def _to_normalized_columns(presence: np.ndarray) -> np.ndarray:
    return (
        presence
        / np.sqrt(presence.sum(axis=1, keepdims=True).clip(1), dtype=np.float32)
    ).T


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: the language labels and a weight per n-gram and language.

    The weights are the landmark presence matrix times the regression coefficients. Precomputing this product gives
    the same outputs as evaluating the kernel between each text and every landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def classify(self, docs: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Predict each text's language. The score is that language's fraction of the summed positive outputs."""
        predictions = np.full(len(docs), UNDETERMINED, object)
        scores = np.zeros(len(docs))
        matrices = presence_matrices(docs["text"]) if self.languages else ()
        for batch_start, presence in zip(
            range(0, len(docs), _TEXTS_PER_BATCH), matrices
        ):
            nonempty_rows = np.flatnonzero(presence.any(axis=1))
            outputs = kernel_products(presence, self.weights)[nonempty_rows]
            clipped = outputs.clip(1e-9)
            predictions[batch_start + nonempty_rows] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[batch_start + nonempty_rows] = (
                clipped.max(axis=1) / clipped.sum(axis=1)
            ).round(4)
        return {"lang_pred": predictions, "score": scores}


def train_language_model(
    labelled_docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Train on `text` and non-null `lang`, using up to `max_training_rows` full texts with an equal quota per language.

    Texts are sampled by content hash, so duplicates count once and row order does not matter. Texts without
    letters are ignored. If there is no labelled text, the model has no languages.
    """
    valid_docs = labelled_docs.select("text", "lang").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(n_landmarks + 1)
        .collect()
    )
    if len(lang_counts) > n_landmarks:
        raise ValueError("there are more languages than landmarks")
    sample = materialize_and_clean_shuffle(
        _sample_per_language(
            valid_docs, lang_counts, max_training_rows // max(1, len(lang_counts))
        )
    )
    landmarks = map_texts(
        sample.filter(col("place") <= n_landmarks // max(1, len(lang_counts))),
        lambda batch: {
            "grams": [
                np.packbits(row).tobytes()
                for row in chain(*presence_matrices(batch["text"]))
            ]
        },
        "grams BINARY",
        ["lang", "place"],
    )
    landmark_rows = sorted(landmarks.collect())
    languages = tuple(sorted({row.lang for row in landmark_rows}))
    packed = np.frombuffer(
        b"".join(row.grams for row in landmark_rows), np.uint8
    ).reshape(-1, (1 << _NGRAM_HASH_BITS) // 8)
    weights = (
        _fit(sample, languages, packed, ridge)
        if landmark_rows
        else np.zeros((1 << _NGRAM_HASH_BITS, 0), np.float32)
    )
    drop_intermediates(sample)
    return LanguageModel(languages, weights)


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to `quota` distinct texts per language, with their pseudorandom rank in `place`.

    `lang_counts` holds each language's approximate distinct count, which sets the fraction kept before the shuffle.
    """
    hash_threshold = coalesce(
        *(
            when(
                col("lang") == lang, min(1.0, 1.5 * quota / count) * _SAMPLE_HASH_RANGE
            )
            for lang, count in lang_counts.items()
        ),
        lit(0.0),
    )
    sampled = docs.withColumn(
        "draw", pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE))
    ).filter(col("draw") < hash_threshold)
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sampled.dropDuplicates(["lang", "draw"])
        .withColumn("place", row_number)
        .filter(col("place") <= quota)
    )


def _fit(
    sample: DataFrame,
    languages: tuple[str, ...],
    packed_landmarks: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Solve (K'K + ridge * L) a = K'Y, where K is the text-landmark kernel and L the landmark-landmark kernel."""
    n_landmarks = len(packed_landmarks)

    def accumulate_normal_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_matrix = _to_normalized_columns(
            np.unpackbits(packed_landmarks, axis=1)
        )
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in slice_by_text_bytes(batches):
            kernels = np.vstack(
                [
                    kernel_products(presence, landmark_matrix)
                    for presence in presence_matrices(batch["text"])
                ]
            )
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            sums += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.repartition(_TRAINING_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums BINARY")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(n_landmarks, -1)
    landmark_matrix = _to_normalized_columns(np.unpackbits(packed_landmarks, axis=1))
    system_matrix = (
        sums[:, :n_landmarks]
        + ridge * (landmark_matrix.T @ landmark_matrix)
        + 1e-6 * np.eye(n_landmarks)
    )
    return landmark_matrix @ np.linalg.solve(
        system_matrix, sums[:, n_landmarks:]
    ).astype(np.float32)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1) to every row, based only on the full `text`. Does not shuffle.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first. Duplicate rows are preserved, existing columns with these two names are
    overwritten, and empty input gives an empty result.
    """
    return map_texts(
        docs, model.classify, "lang_pred STRING, score DOUBLE", docs.columns
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, and set `lang` to the prediction."""
    nested_docs = docs.select("text", struct("*").dropFields("text").alias("row"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    accepted = identify_languages(nested_docs, model).filter(is_confident)
    overrides = {"text": col("text"), "lang": col("lang_pred")}
    return accepted.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )
