"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings (Rong et al., 2013).

Under any global ordering, two sufficiently similar sets share a shingle in their prefixes. The first ordering
puts rare shingles first, and a join on its prefixes generates candidate pairs. A pair must also pass the prefix
filter of every other ordering before it is verified. Each ordering starts with the shingles unique to one
document, so most documents have no shared prefix and never enter the join.

To avoid enumerating all pairs in a group, identical sets are deduplicated first. The documents for each prefix
shingle are then compared with the most central one, which connects a group of near-duplicates at linear cost. Finally,
the remaining candidates are verified, skipping pairs already connected because they cannot change a component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    asc_nulls_last,
    ceil,
    col,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from latentshelf.functions.columns import with_pushdown_barrier
from latentshelf.kernels.arrays import start_offsets
from latentshelf.llm import arrays
from latentshelf.llm.blocks import BLOCK_BYTES, DocumentBlocks, document_counts
from latentshelf.llm.components import connected_components, relabel
from latentshelf.llm.frames import (
    select_id_and_text,
    materialize_and_clean_shuffle,
    slice_by_text_bytes,
)
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.storage import drop_intermediates

SHINGLE_WORDS = 5
MIN_PERCENT = 80
N_ORDERS = 3
POSTINGS_PER_SALT = 256

_BYTES_PER_WORD = 6
_SETS_SCHEMA = "doc_id BIGINT, size BIGINT, digest BINARY, shared ARRAY<BIGINT>, n_prefix INT, other_prefixes ARRAY<ARRAY<INT>>"
_SETS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "n_prefix": pa.int32(),
        "other_prefixes": pa.list_(pa.list_(pa.int32())),
    }
)


@dataclass(frozen=True)
class _Shingler:
    """Builds shingle sets and their prefixes for a block of documents."""

    words: int
    percent: int
    n_orders: int

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and shingle_words positive"
            )

    def sets(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for batch in slice_by_text_bytes([docs]):
            row_indices, word_hashes = arrays.hash_words(pc.ascii_lower(batch["text"]))
            window_hashes = arrays.hash_windows(word_hashes, self.words)
            word_counts = np.bincount(row_indices, minlength=len(batch))
            for start, count in zip(
                start_offsets(word_counts).tolist(), word_counts.tolist()
            ):
                if count >= self.words:
                    shingles = np.sort(
                        window_hashes[start : start + count - self.words + 1]
                    )
                    yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
                else:
                    yield arrays.hash_windows(
                        word_hashes[start : start + count], max(1, count)
                    )

    def count(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles in a block and their document frequencies within it."""
        shingles = np.sort(np.concatenate(list(self.sets(docs))))
        run_starts, counts = arrays.find_runs(shingles)
        return shingles[run_starts], counts

    def describe(
        self, _: int, docs: pa.RecordBatch, frequency_table: pa.Table
    ) -> pa.Table:
        """Return each document's set size and, for candidates, the digest, prefixes and shared shingles (rarest first)."""
        shingle_sets = list(self.sets(docs))
        frequencies = np.split(
            document_counts(frequency_table, np.concatenate(shingle_sets)),
            np.cumsum(list(map(len, shingle_sets))),
        )
        rows = []
        for doc_id, shingles, frequency in zip(
            docs["doc_id"].to_pylist(), shingle_sets, frequencies
        ):
            row = {"doc_id": doc_id, "size": len(shingles)}
            shared = shingles[frequency > 1]
            min_overlap = -(-self.percent * len(shingles) // 100)
            n_prefix = len(shared) - min_overlap + 1
            if doc_id is not None and len(shared) and n_prefix > 0:
                orderings = (
                    np.sort(arrays.mix64(shared + np.uint64(seed)))
                    for seed in range(1, self.n_orders)
                )
                row |= {
                    "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
                    "shared": shared[
                        np.argsort(frequency[frequency > 1], kind="stable")
                    ].view(np.int64),
                    "n_prefix": n_prefix,
                    # Truncating hashes to 32 bits can only add a few false positives, which verification removes.
                    "other_prefixes": [
                        hashes[:n_prefix].astype(np.int32) for hashes in orderings
                    ],
                }
            rows.append(row)
        return pa.Table.from_pylist(rows, _SETS_ARROW_SCHEMA)


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    *,
    n_orders: int = N_ORDERS,
    block_bytes: int = BLOCK_BYTES,
    postings_per_salt: int = POSTINGS_PER_SALT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    Each text becomes a set of shingles after lowercasing A-Z and splitting on ASCII whitespace. A text with
    fewer than `shingle_words` words forms a single shingle. Two documents share an edge when their Jaccard
    similarity is at least `min_percent` percent. Shingles are compared by 64-bit hashes.

    Null or blank text has an empty set and no edges. A row with a null id has no edges and a null component.
    Rows sharing an id are one document, which can match on any of its texts. Texts are never truncated, other
    columns are ignored, and empty input gives an empty result. Keyword-only arguments do not affect the result.
    """
    doc_sets, distinct_sets = _build_distinct_shingle_sets(
        docs, _Shingler(shingle_words, min_percent, n_orders), block_bytes
    )
    postings = materialize_and_clean_shuffle(
        _build_postings_with_centres(distinct_sets)
    )
    centre_edges = _verify_candidate_pairs(
        _pair_with_centres(postings, min_percent), distinct_sets, min_percent
    )
    groups = connected_components(
        _copies(doc_sets, distinct_sets).union(centre_edges.drop("similarity"))
    )
    non_centre_postings = postings.filter(col("set") != col("centre")).drop("centre")
    grouped_postings = materialize_and_clean_shuffle(
        relabel(non_centre_postings, groups, "group")
    )
    merged_groups = connected_components(
        _find_cross_group_links(
            grouped_postings, distinct_sets, min_percent, postings_per_salt
        )
    )

    doc_sizes = doc_sets.select(
        "doc_id", col("size").alias("n_shingles"), col("doc_id").alias("component_id")
    )
    result = materialize_and_clean_shuffle(
        relabel(
            relabel(doc_sizes, groups, "component_id"), merged_groups, "component_id"
        )
    )
    drop_intermediates(
        doc_sets, distinct_sets, postings, groups, grouped_postings, merged_groups
    )
    return result


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Each set is represented by its lowest document id. The first DataFrame has `left` < `right` and their `similarity`;
    the second maps each duplicate `doc_id` to its `representative`. Shingling and edge cases are as in
    `find_near_duplicate_components`. Prefer that for large near-duplicate groups, whose pair count is quadratic.
    """
    doc_sets, distinct_sets = _build_distinct_shingle_sets(
        docs, _Shingler(shingle_words, min_percent, N_ORDERS), BLOCK_BYTES
    )
    postings = materialize_and_clean_shuffle(
        _build_postings_with_centres(distinct_sets).drop("centre")
    )
    edges = _find_cross_group_links(
        postings, distinct_sets, min_percent, POSTINGS_PER_SALT
    )
    pairs = materialize_and_clean_shuffle(
        edges.withColumns(
            {"left": least("left", "right"), "right": greatest("left", "right")}
        )
    )
    duplicates = materialize_and_clean_shuffle(
        _copies(doc_sets, distinct_sets).filter(col("left") != col("right")).distinct()
    )
    drop_intermediates(doc_sets, distinct_sets, postings)
    return pairs, duplicates.toDF("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the lowest id in each component, with all its columns.

    Among rows sharing an id, the one whose text sorts first is kept. Rows with a null id are deduplicated by text.
    """
    components = find_near_duplicate_components(docs, shingle_words, min_percent)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    representatives = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    ).join(duplicate_ids, "doc_id", "anti")
    doc_window = Window.partitionBy("doc_id", when(isnull("doc_id"), sha2("text", 256)))
    row_number = F.row_number().over(doc_window.orderBy(asc_nulls_last("text")))
    deduplicated = representatives.withColumn("place", row_number).filter(
        col("place") == 1
    )
    return deduplicated.select("text", "row.*").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _build_distinct_shingle_sets(
    docs: DataFrame, shingler: _Shingler, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize per-document shingle set metadata and the distinct candidate sets, each keyed by its lowest id."""
    blocks = DocumentBlocks.of(select_id_and_text(docs), block_bytes)
    frequencies = blocks.shared_keys(shingler.count, _BYTES_PER_WORD)
    doc_sets = materialize_and_clean_shuffle(
        blocks.revisit(frequencies, shingler.describe, _SETS_SCHEMA)
    )
    drop_intermediates(blocks.table, frequencies)
    first_values = (
        first(name).alias(name)
        for name in ("size", "shared", "n_prefix", "other_prefixes")
    )
    by_digest = doc_sets.filter(isnotnull("digest")).groupBy("digest")
    return doc_sets, materialize_and_clean_shuffle(
        by_digest.agg(F.min("doc_id").alias("doc_id"), *first_values)
    )


def _copies(doc_sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return an edge from each candidate document to the lowest id with an identical shingle set."""
    members, representatives = (
        df.filter(isnotnull("digest")).select(
            F.hex("digest").alias("digest"), col("doc_id").alias(side)
        )
        for df, side in ((doc_sets, "left"), (distinct_sets, "right"))
    )
    return join_dimension(members, representatives, "digest").drop("digest")


def _build_postings_with_centres(distinct_sets: DataFrame) -> DataFrame:
    """Build one posting per set and prefix `token`, with the token's `centre`. Tokens in only one prefix are dropped.

    `rest` is the set's suffix length, including the token. The centre is the set with the smallest fraction of
    shingles ordered before the token.
    """
    tokens = posexplode(F.slice("shared", 1, col("n_prefix"))).alias("place", "token")
    exploded = distinct_sets.withColumn("n_shared", size("shared")).select(
        "doc_id", "size", "n_shared", tokens
    )
    suffix_length = col("n_shared") - col("place")
    entry = struct(
        (1 - suffix_length / col("size")).alias("rarer"),
        "doc_id",
        "size",
        suffix_length.alias("rest"),
    )
    postings = exploded.select(
        "token", entry.alias("set"), col("doc_id").alias("group")
    )
    centres = postings.groupBy("token").agg(
        F.min("set").alias("centre"), F.count("*").alias("n")
    )
    return join_dimension(postings, centres.filter(col("n") > 1).drop("n"), "token")


def _passes_positional_filter(left: Column, right: Column, min_percent: int) -> Column:
    """Check whether two sets can reach the similarity threshold, assuming this is their first shared token."""
    return (100 + min_percent) * least(left.rest, right.rest).cast(
        "long"
    ) >= min_percent * (left.size + right.size)


def _pair_with_centres(postings: DataFrame, min_percent: int) -> DataFrame:
    pairs = postings.filter(
        _passes_positional_filter(col("set"), col("centre"), min_percent)
    )
    return pairs.select(
        col("set.doc_id").alias("left"), col("centre.doc_id").alias("right")
    )


def _find_cross_group_links(
    postings: DataFrame,
    distinct_sets: DataFrame,
    min_percent: int,
    postings_per_salt: int,
) -> DataFrame:
    """Return the edges between different groups as pairs of group ids with the edge's `similarity`.

    Only sets outside a token's largest group probe its posting list. Long lists are salted to reduce skew.
    """
    group_sizes = postings.groupBy("token", "group").agg(F.count("*").alias("n"))
    token_stats = group_sizes.groupBy("token").agg(
        F.max(struct("n", "group")).getField("group").alias("largest"),
        ceil(F.sum("n") / postings_per_salt).alias("n_salts"),
        F.count("*").alias("n_groups"),
    )
    multi_group_postings = join_dimension(
        postings, token_stats.filter(col("n_groups") > 1), "token"
    )
    is_probe = col("group") != col("largest")
    salt = pmod(xxhash64("set.doc_id"), col("n_salts"))
    indexed = multi_group_postings.select(
        "token", salt.alias("salt"), "set", "group", is_probe.alias("probes_too")
    )
    probes = multi_group_postings.filter(is_probe).select(
        "token",
        explode(sequence(lit(0), col("n_salts") - 1)).alias("salt"),
        col("set").alias("probe"),
        col("group").alias("probe_group"),
    )
    is_canonical_pair = ~col("probes_too") | (col("probe_group") < col("group"))
    pairs = indexed.join(probes, ["token", "salt"]).filter(
        is_canonical_pair
        & _passes_positional_filter(col("set"), col("probe"), min_percent)
    )
    pairs = pairs.selectExpr(
        "set.doc_id AS left", "probe.doc_id AS right", "group", "probe_group"
    )
    return _verify_candidate_pairs(pairs, distinct_sets, min_percent).selectExpr(
        "group AS left", "probe_group AS right", "similarity"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, distinct_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct pairs that pass the remaining orderings' prefix filters and the exact Jaccard check."""
    candidates = pairs.filter(col("left") != col("right")).distinct()
    for side in ("left", "right"):
        set_struct = struct("size", "shared", "other_prefixes").alias(f"{side}_set")
        candidates = join_dimension(
            candidates,
            distinct_sets.select(col("doc_id").alias(side), set_struct),
            side,
        )
    left = col("left_set")
    right = col("right_set")
    prefixes_overlap = forall(
        zip_with(left.other_prefixes, right.other_prefixes, arrays_overlap), lambda x: x
    )
    overlap = when(
        prefixes_overlap, size(array_intersect(left.shared, right.shared)).cast("long")
    )
    total_size = (left.size + right.size).alias("sizes")
    with_overlap = candidates.select(
        *pairs.columns, with_pushdown_barrier(overlap.alias("both"), total_size)
    )
    union_size = col("sizes") - col("both")
    similar_pairs = with_overlap.filter(100 * col("both") >= min_percent * union_size)
    return similar_pairs.select(
        *pairs.columns, (col("both") / union_size).alias("similarity")
    )
