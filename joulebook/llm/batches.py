"""Array helpers for operator code that processes Arrow batches on executors."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

# Bytes of text a task processes at a time. Peak memory is a small multiple of this, or of the longest single text.
SLICE_BYTES = 4 << 20
# Larger slices amortize expensive per-distinct-word work, which justifies doubling the memory.
LARGE_SLICE_BYTES = 8 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size is at most `max_size` plus one item."""
    slice_ids = (np.cumsum(sizes) - sizes) // max_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of at most `max_rows` rows."""
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about `slice_bytes` bytes without splitting any text. Nulls become empty."""
    texts = texts.fill_null("")
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield row_slice, texts[row_slice]
        # Python workers are reused across tasks and would otherwise retain the peak memory of every operator they run.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def sanitize_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF, returning a struct column with the given schema."""

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(func(chunk))
            for _, chunk in iter_text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(apply, schema)(sanitize_utf8_text())


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated UTF-8 bytes, and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


class BagOfWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so values can be computed once per `distinct` word and reused."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    n_texts: int

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the word occurrences in each text."""
        return np.bincount(self.text, values[self.word], self.n_texts).astype(float)


def build_bag_of_words(texts: pa.Array) -> BagOfWords:
    """Split texts into words and dictionary-encode them."""
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    return BagOfWords(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
    )
