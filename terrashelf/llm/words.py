"""Pre-tokenization of texts into words that a byte-level BPE vocabulary encodes independently."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from terrashelf.llm.batches import to_binary_array, flatten_to_bytes

# Latin letters with an optional leading space. Always one pre-token if ``supports_per_word_encoding`` is true.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Pre-tokenizer and normalizer steps under which no token spans a boundary produced by ``split_words``.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _PRETOKENIZER_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class SplitTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    Text ``i`` is the concatenation of ``distinct[slot]`` for each slot in ``slots[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    slots: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> SplitTexts:
    """Split texts where whitespace begins, and between an ASCII letter and a period or comma.

    Whitespace stays attached to the following word, so concatenating the words reproduces the text.
    """
    data, text_offsets = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_boundary[1:-1] = ((current == ord(".")) | (current == ord(","))) & (
        (previous | 0x20) - np.uint8(ord("a")) < 26
    )
    space_offsets = (
        np.flatnonzero(
            ((current == ord(" ")) | (current == ord("\n"))) & (previous > ord(" "))
        )
        + 1
    )
    is_boundary[space_offsets] = True
    after_multibyte = space_offsets[data[space_offsets - 1] >= 0x80]
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    return SplitTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether per-word and whole-text encoding are guaranteed to give the same ids for this vocabulary."""
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or definition["model"].get("dropout")
    ):
        return False
    if not all(map(_is_word_local_token, definition["added_tokens"])):
        return False
    if split_steps:
        is_word_local = all(step in _LOCAL_NORMALIZERS for step in normalizers)
        return split_steps == [_SPACE_DROPPING_SPLIT] and is_word_local
    return last_step.get("use_regex", True) and not normalizers


def _is_word_local_token(token: dict) -> bool:
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        depends_on_context
        or re.search(r"[\s.,]", token["content"])
        or PLAIN_WORD.fullmatch(token["content"])
    )
