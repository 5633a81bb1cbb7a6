"""Character n-grams of words, hashed to 64-bit keys."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from joulebook.llm.batches import (
    sizes_to_offsets,
    ranges,
    get_string_buffers,
    iter_text_slices,
)

NGRAM_SIZES = range(3, 8)

_PUNCTUATION = string.punctuation + "«»“”„‘’¡¿…"
_HASH_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)
_CHAR_BATCH_SIZE = 1 << 17


def hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of subword hashes as (word indices, hash keys).

    Each word is lowercased, stripped of leading and trailing punctuation, and padded with boundary markers. Its
    subwords are its n-grams of `NGRAM_SIZES` characters, plus the whole word if it exceeds the largest size.
    """
    normalised = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), _PUNCTUATION)
    for row_slice, padded in iter_text_slices(
        pc.binary_join_element_wise(" ", normalised, " ", ""), _CHAR_BATCH_SIZE
    ):
        codepoints = np.frombuffer(
            get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        lengths = pc.utf8_length(padded).to_numpy()
        word_indices = np.arange(row_slice.start, row_slice.stop)
        char_to_word = np.repeat(word_indices, lengths)
        keys = codepoints
        for n in range(2, NGRAM_SIZES.stop):
            keys = keys[:-1] * _HASH_MULTIPLIER + codepoints[n - 1 :]
            if n in NGRAM_SIZES:
                valid_starts = np.flatnonzero(
                    char_to_word[: len(keys)] == char_to_word[n - 1 :]
                )
                yield char_to_word[valid_starts], keys[valid_starts]
        powers = _HASH_MULTIPLIER ** np.arange(lengths.max())
        word_hashes = np.add.reduceat(
            codepoints * powers[-ranges(1 - lengths, lengths)],
            sizes_to_offsets(lengths)[:-1],
        )
        yield word_indices[lengths >= NGRAM_SIZES.stop], word_hashes[
            lengths >= NGRAM_SIZES.stop
        ]
