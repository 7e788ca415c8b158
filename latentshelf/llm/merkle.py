"""Document fingerprinting and diffing with Merkle trees.

The tree has four levels: document, section, paragraph and sentence. Equal root hashes mean equal texts. To locate
the edits between two texts, only the subtrees that differ are traversed.

Each line is a paragraph. A section ends at a blank line or at a boundary determined by a paragraph's digest. This
content-defined chunking also splits unstructured text and keeps later sections unchanged after an insertion.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from latentshelf.llm.arrays import to_strings
from latentshelf.llm.frames import map_texts

LEVELS = ("document", "section", "paragraph", "sentence")
PARAGRAPHS_PER_SECTION = 8

_DIGEST_BYTES = 16
_PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。\s]*|[.!?。\s]+")
_RANGES_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


class Node(NamedTuple):
    """A Merkle tree node spanning `length` characters. Its children cover the span exactly."""

    digest: bytes
    length: int
    children: Sequence["Node"]


class TextDiff(NamedTuple):
    """A diff of two texts: the second text's fingerprint, the unchanged fraction, and the changed character ranges."""

    fingerprint: str
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def _make_leaf(sentence: str) -> Node:
    return Node(
        hashlib.blake2b(b"\0" + sentence.encode(), digest_size=_DIGEST_BYTES).digest(),
        len(sentence),
        (),
    )


def _make_branch(children: Sequence[Node]) -> Node:
    hasher = hashlib.blake2b(
        b"".join([b"\1", *(child.digest for child in children)]),
        digest_size=_DIGEST_BYTES,
    )
    return Node(hasher.digest(), sum(child.length for child in children), children)


def build_tree(text: str) -> Node:
    """Build the Merkle tree for the full text."""
    sections, paragraphs = [], []
    for line in _PARAGRAPH.findall(text):
        paragraphs.append(_make_branch(list(map(_make_leaf, _SENTENCE.findall(line)))))
        if line.isspace() or paragraphs[-1].digest[0] % PARAGRAPHS_PER_SECTION == 0:
            sections.append(_make_branch(paragraphs))
            paragraphs = []
    return _make_branch(
        [*sections, _make_branch(paragraphs)] if paragraphs else sections
    )


PositionedNodes = list[tuple[int, Node]]


def _expand_children(nodes: PositionedNodes) -> PositionedNodes:
    """Return the children of the given nodes, each with its start offset."""
    children = []
    for start, node in nodes:
        for child in node.children:
            children.append((start, child))
            start += child.length
    return children


def _find_unmatched_nodes(
    nodes: PositionedNodes, other_nodes: PositionedNodes
) -> PositionedNodes:
    digest_counts = Counter(node.digest for _, node in other_nodes)
    unmatched = []
    for start, node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append((start, node))
    return unmatched


def _to_char_ranges(nodes: PositionedNodes) -> list[tuple[int, int]]:
    ranges = []
    for start, node in nodes:
        ranges.append(
            (
                ranges.pop()[0] if ranges and ranges[-1][1] == start else start,
                start + node.length,
            )
        )
    return ranges


def compare_trees(base: Node, other: Node) -> TextDiff:
    """Diff two trees level by level, descending only into unmatched nodes. Moved subtrees do not count as edits."""
    if base.digest == other.digest:
        return TextDiff(other.digest.hex(), 1.0, [], [])
    base_nodes, other_nodes = [(0, base)], [(0, other)]
    for _ in LEVELS[1:]:
        base_nodes, other_nodes = _expand_children(base_nodes), _expand_children(
            other_nodes
        )
        base_nodes, other_nodes = _find_unmatched_nodes(
            base_nodes, other_nodes
        ), _find_unmatched_nodes(other_nodes, base_nodes)
    changed_chars = sum(node.length for _, node in base_nodes + other_nodes)
    return TextDiff(
        other.digest.hex(),
        1 - changed_chars / (base.length + other.length),
        _to_char_ranges(base_nodes),
        _to_char_ranges(other_nodes),
    )


def _iter_branches(tree: Node) -> Iterator[tuple[str, int, int, bytes]]:
    nodes = [(0, tree)]
    for level in LEVELS[1:-1]:
        nodes = _expand_children(nodes)
        yield from (
            (level, start, start + node.length, node.digest) for start, node in nodes
        )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Replace `text` with `fingerprint` (the root hash) and `branches` (sections and paragraphs), without a shuffle.

    Null text is treated as empty, and texts are never truncated. Each input row, including duplicates, produces one
    output row. Other columns pass through unless they have one of those names. Empty input gives an empty result.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict[str, list]:
        trees = list(map(build_tree, to_strings(batch["text"])))
        return {
            "fingerprint": [tree.digest.hex() for tree in trees],
            "branches": [list(_iter_branches(tree)) for tree in trees],
        }

    added_schema = "fingerprint STRING, branches ARRAY<STRUCT<level: STRING, start: BIGINT, end: BIGINT, digest: BINARY>>"
    return map_texts(docs, fingerprint_batch, added_schema, docs.drop("text").columns)


def compare_versions(docs: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Replace `text` with its `fingerprint`, and each column in `version_cols` with its `TextDiff` against `text`.

    Nulls, long texts, duplicate rows, other columns and empty input are handled as in `fingerprint_documents`. Two
    empty texts have a `likeness` of 1.
    """

    def diff_batch(batch: pa.RecordBatch) -> dict[str, list]:
        columns = {name: [] for name in ("fingerprint", *version_cols)}
        for text, *versions in zip(
            *(to_strings(batch[name]) for name in ("text", *version_cols))
        ):
            tree = build_tree(text)
            columns["fingerprint"].append(tree.digest.hex())
            for name, version in zip(version_cols, versions):
                columns[name].append(compare_trees(tree, build_tree(version)))
        return columns

    diff_type = f"STRUCT<fingerprint: STRING, likeness: DOUBLE, removed: {_RANGES_TYPE}, added: {_RANGES_TYPE}>"
    added_schema = ", ".join(
        ["fingerprint STRING", *(f"`{name}` {diff_type}" for name in version_cols)]
    )
    return map_texts(
        docs, diff_batch, added_schema, docs.drop("text", *version_cols).columns
    )
