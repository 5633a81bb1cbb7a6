"""Byte-level BPE tokenization that encodes each distinct word only once per batch."""

import json
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from joulebook.llm.batches import sizes_to_offsets, ranges, get_string_buffers

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))
# ASCII letters and digits, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_IS_WORD_START = _IS_LETTER | np.isin(
    _BYTE_VALUES, [*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# The ASCII punctuation between the space and the digits (0x21-0x2F).
_PUNCTUATION_MARKS = string.punctuation[:15]
# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and all other bytes to U+0100 onwards.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in _BYTE_VALUES]
)
_BYTE_TO_CODEPOINT = np.where(
    _IS_VISIBLE, _BYTE_VALUES, 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u4")
# The pre-tokenizer never splits words matching this pattern, so they can go directly to the BPE model.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]+$"


class WordwiseTokenizer:
    """Encodes words independently, using a `tokenizers` file whose tokens never cross word boundaries."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        has_unsafe_tokens = any(
            token.isalpha() or set(token) & {" ", "\n", *_PUNCTUATION_MARKS}
            for token in added_tokens
        )
        if (
            not is_plain_byte_level
            or has_unsafe_tokens
            or config["normalizer"]
            or config["truncation"]
            or config["padding"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. No special tokens are added."""
        data, offsets = get_string_buffers(texts)
        split_points = _find_safe_split_points(data, offsets)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(split_points) - 1, buffers
        ).dictionary_encode()
        word_token_ids, token_counts = self._encode_each(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_ids = word_token_ids[
            ranges(
                sizes_to_offsets(token_counts)[word_indices], token_counts[word_indices]
            )
        ]
        return (
            token_ids,
            sizes_to_offsets(token_counts[word_indices])[
                np.searchsorted(split_points, offsets)
            ],
        )

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_string_buffers(words)
        raw_bytes = data.tobytes()
        byte_level_text = _BYTE_TO_CODEPOINT[data].tobytes().decode("utf-32-le")
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        bpe_tokenize = self._tokenizer.model.tokenize
        token_ids = array("I")
        token_offsets = [0]
        for start, stop, is_plain in zip(
            offsets.tolist(), offsets[1:].tolist(), plain_mask.tolist()
        ):
            if is_plain:
                token_ids.fromlist(
                    [token.id for token in bpe_tokenize(byte_level_text[start:stop])]
                )
            else:
                token_ids.fromlist(
                    self._tokenizer.encode(
                        raw_bytes[start:stop].decode(), add_special_tokens=False
                    ).ids
                )
            token_offsets.append(len(token_ids))
        return np.array(token_ids, "<u4"), np.diff(token_offsets)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the tokenizer always splits.

    These are text boundaries, the last whitespace before a word, and punctuation directly after a word.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        _IS_WORD_START[data[separators + 1]] & ~is_split[separators + 1]
    ]
    # A space is attached to the following word, whereas a newline is split on both sides.
    is_split[separators] = is_split[separators[data[separators] == ord("\n")] + 1] = (
        True
    )
    punctuation = (
        np.flatnonzero(
            (data[2:] >= ord(_PUNCTUATION_MARKS[0]))
            & (data[2:] <= ord(_PUNCTUATION_MARKS[-1]))
        )
        + 2
    )
    follows_accented_letter = (data[punctuation - 2] == 0xC3) & ~np.isin(
        data[punctuation - 1], list("×÷".encode())
    )
    is_split[
        punctuation[_IS_LETTER[data[punctuation - 1]] | follows_accented_letter]
    ] = True
    return np.flatnonzero(is_split)
