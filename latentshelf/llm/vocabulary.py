"""Byte-level BPE vocabulary loaded from a `tokenizers` JSON file."""

import json
import os
import re
import string
import zlib
from collections.abc import Callable
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from latentshelf.kernels.arrays import ArrowColumn, to_lists
from latentshelf.llm.arrays import flat_bytes, to_binary, to_strings

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Short words from long-established Unicode ranges, which split identically across Unicode versions.
_PLAIN_WORD = re.compile(
    r"[\x00-\u07ff\u2000-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]{0,256}"
)

_STOPS = ".,;:!?"
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]


def split_words(texts: ArrowColumn) -> pa.ListArray:
    """Split each text into words (as bytes) at boundaries where the tokenizer splits regardless of context.

    Boundaries fall before a space followed by a non-whitespace character in the same text, and between an ASCII
    letter and a newline or a punctuation mark in `_STOPS`.
    """
    data, offsets = flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True)[
        data[spaces + 1]
    ]
    is_boundary[offsets - 1] = False
    before_delimiter = np.flatnonzero(
        reduce(np.logical_or, (data[1:] == byte for byte in f"{_STOPS}\n".encode()))
    )
    is_boundary[before_delimiter + 1] = np.isin(
        np.arange(256), list(string.ascii_letters.encode())
    )[data[before_delimiter]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_lists(
        np.diff(np.searchsorted(boundaries, offsets)),
        to_binary(data, np.diff(boundaries)),
    )


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map vocabulary symbols from U+0100 onwards to non-printable bytes. Printable bytes represent themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether encoding word by word gives the same token ids as encoding the whole text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
        or model["dropout"]
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    added_tokens_within_words = all(
        re.fullmatch(rf"[^\s{_STOPS}]+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    uses_standard_split = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return (
        uses_standard_split
        and merge_ids == sorted(merge_ids)
        and added_tokens_within_words
    )


class Vocabulary:
    """BPE vocabulary read on the driver and serialized with each task. Defaults to a file in `TOKENIZER_DIR`."""

    def __init__(self, path: str | None = None):
        config_bytes = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        if not _is_plain_byte_level(json.loads(config_bytes)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._packed = zlib.compress(config_bytes, 1)

    def _tokens(self) -> tuple[dict[bytes, int], dict[str, int]]:
        """Return the token-to-id mappings for BPE pieces and for added tokens."""
        config = json.loads(zlib.decompress(self._packed))
        symbol_to_byte = _build_symbol_to_byte_map()
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocab = config["model"]["vocab"].items()
        ranks = {
            piece.translate(symbol_to_byte).encode("latin-1"): rank
            for piece, rank in vocab
            if piece not in added
        }
        return ranks, added

    def pieces(self) -> pa.Table:
        """Return a table of every token's `id` and `piece` bytes."""
        ranks, added = self._tokens()
        ids = pa.array([*ranks.values(), *added.values()], pa.int32())
        return pa.table({"id": ids, "piece": [*ranks, *map(str.encode, added)]})

    def word_encoder(self) -> Callable[[ArrowColumn], pa.ListArray]:
        """Return a per-task function that encodes words to the same ids as `tokenizers`, without adding special tokens.

        Plain words are encoded with `tiktoken`, which applies the same merges about five times as fast.
        """

        @cache
        def get_fast_encoder() -> tuple[Callable[[str], list[int]], re.Pattern]:
            ranks, added = self._tokens()
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return encoding.encode_ordinary, re.compile(
                "|".join(map(re.escape, added)) or "(?!)"
            )

        @cache
        def get_tokenizer() -> Tokenizer:
            return Tokenizer.from_buffer(zlib.decompress(self._packed))

        def encode(words: ArrowColumn) -> pa.ListArray:
            encode_plain, added_token_pattern = get_fast_encoder()
            ids = (
                (
                    encode_plain(word)
                    if _PLAIN_WORD.fullmatch(word)
                    and not added_token_pattern.search(word)
                    else get_tokenizer().encode(word, add_special_tokens=False).ids
                )
                for word in to_strings(words)
            )
            return pa.array(ids, pa.list_(pa.int32()))

        return encode
