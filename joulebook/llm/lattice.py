"""Unigram models over a fixed subword vocabulary, marginalised over all segmentations (Kudo, 2018).

A word is encoded as a space followed by its UTF-8 bytes. Pieces never cross word boundaries, so a text's
probability is the product of its word probabilities, and each distinct word needs only one lattice. Every single
byte is a piece, so any text can be segmented. Training updates only the probabilities, never the set of pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from joulebook.llm.batches import (
    sizes_to_offsets,
    ranges,
    get_string_buffers,
    slice_by_size,
)

VOCABULARY_FILE = "piece_bpe_32k.model"
# ID of the end-of-text piece. It has no bytes, so it never appears in a word's lattice.
END = 0

_MAX_LATTICE_BYTES = 1 << 18
_WORD_CHUNK_BYTES = 2048
_CHUNK_OVERLAP_BYTES = 256


class Vocabulary:
    """A byte trie of subword pieces, with `prior` probabilities from the vocabulary file."""

    def __init__(self, weights: Mapping[bytes, float]):
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        weights = dict.fromkeys(required_pieces, min(weights.values())) | dict(weights)
        self.pieces = list(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, END)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) where there is no transition."""
        return self._steps.get_indexer(nodes << 8 | next_bytes) + 1


def read_vocabulary(path: str) -> Vocabulary:
    """Load pieces and their scores from a SentencePiece model file.

    Unigram scores are log probabilities. BPE scores are negated ranks, converted to probabilities with Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = np.array(model.get_score(ids))
    scores_are_ranks = np.array_equal(scores, np.round(scores))
    probs = (
        1 / (1 + np.argsort(-scores, kind="stable").argsort())
        if scores_are_ranks
        else np.exp(scores)
    )
    weights: dict[bytes, float] = defaultdict(float)
    for piece, prob in zip(model.id_to_piece(ids), probs):
        weights[piece.replace("▁", " ").encode()] += prob
    return Vocabulary(weights)


class Lattice:
    """Segmentation lattice for a batch of byte strings, which must be sorted by descending length.

    Column t holds the edges that end after byte t of any string, so the forward and backward passes take one
    vectorised step per column. A node is a position in a string; nodes at position t are numbered from `first[t]`.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        nodes_per_position = np.searchsorted(
            -lengths, -np.arange(lengths[0] + 1), side="right"
        )
        self.first = sizes_to_offsets(nodes_per_position)
        self.final = self.first[lengths] + np.arange(len(lengths))
        self.columns = []
        string_idx = source = state = np.empty(0, np.int64)
        for t, count in enumerate(nodes_per_position[1:]):
            active = np.flatnonzero((state > 0) & (string_idx < count))
            string_idx = np.append(string_idx[active], np.arange(count))
            source = np.append(source[active], self.first[t] + np.arange(count))
            state = vocabulary.step(
                np.append(state[active], np.zeros(count, np.int64)),
                data[starts[string_idx] + t],
            )
            piece_ids = vocabulary.piece_at[state]
            edges = np.flatnonzero(piece_ids != END)
            self.columns.append((string_idx[edges], source[edges], piece_ids[edges]))

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning the log of the total probability of all paths to each node."""
        alpha = np.zeros(self.first[-1])
        for t, (string_idx, source, piece_ids) in enumerate(self.columns, 1):
            terms = alpha[source] + log_probs[piece_ids]
            maxima = np.full(self.first[t + 1] - self.first[t], -np.inf)
            np.maximum.at(maxima, string_idx, terms)
            alpha[self.first[t] : self.first[t + 1]] = maxima + np.log(
                np.bincount(string_idx, np.exp(terms - maxima[string_idx]))
            )
        return alpha

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, with `weights` as the string frequencies."""
        alpha = self.forward(log_probs)
        counts = np.zeros(len(log_probs))
        node_counts = np.zeros(len(alpha))
        node_counts[self.final] = weights
        for t, (string_idx, source, piece_ids) in reversed(
            list(enumerate(self.columns, 1))
        ):
            target = self.first[t] + string_idx
            edge_counts = node_counts[target] * np.exp(
                alpha[source] + log_probs[piece_ids] - alpha[target]
            )
            np.add.at(node_counts, source, edge_counts)
            np.add.at(counts, piece_ids, edge_counts)
        return counts


def compute_word_log_likelihoods(
    vocabulary: Vocabulary, log_probs: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return the natural log of each word's marginal probability under each model (one per row of `log_probs`)."""
    totals = np.zeros((len(log_probs), len(words)))
    for word_idx, sign, lattice in _build_lattices(vocabulary, words):
        for model_totals, model_log_probs in zip(totals, log_probs):
            np.add.at(
                model_totals,
                word_idx,
                sign * lattice.forward(model_log_probs)[lattice.final],
            )
    return totals


def fit_piece_log_probs(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    n_texts: np.ndarray,
    iterations: int,
    prior_pieces: float = 1000,
) -> np.ndarray:
    """Fit piece log probabilities by expectation maximisation, returning one row per model.

    `word_counts` holds the `count` of each `word` in the `n_texts[model]` texts of each `model`. The vocabulary
    prior initialises the estimate and smooths it with a total of `prior_pieces` pseudo-counts. Each iteration
    collects at most one value per model and piece to the driver.
    """
    log_probs = np.tile(np.log(vocabulary.prior), (len(n_texts), 1))
    for _ in range(iterations):
        partial_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, vocabulary, log_probs),
            "cell bigint, count double",
        )
        flat_idx, expected = (
            column.to_numpy()
            for column in partial_counts.groupBy("cell").sum("count").toArrow().columns
        )
        counts = np.tile(prior_pieces * vocabulary.prior, (len(n_texts), 1))
        counts.flat[flat_idx] += expected
        counts[:, END] += n_texts
        log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log_probs


def _compute_expected_counts(
    vocabulary: Vocabulary, log_probs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(log_probs.shape)
    for batch in batches:
        model_ids = batch["model"].to_numpy()
        for model_id in np.unique(model_ids):
            rows = batch.filter(model_ids == model_id)
            for word_idx, sign, lattice in _build_lattices(vocabulary, rows["word"]):
                counts[model_id] += lattice.expected_counts(
                    log_probs[model_id], sign * rows["count"].to_numpy()[word_idx]
                )
    flat_idx = np.flatnonzero(counts > 0)
    yield pa.record_batch({"cell": flat_idx, "count": counts.flat[flat_idx]})


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, Lattice]]:
    """Yield (word indices, signs, lattice) batches of bounded size that cover all bytes of the words.

    Very long words are split into chunks that are processed together. The forward recursion quickly becomes
    independent of its starting point, so each chunk after the first is prefixed with an overlap, whose own score
    is then subtracted (sign -1). This accounts for pieces that span a chunk boundary.
    """
    data, offsets = get_string_buffers(words)
    data = np.insert(data, offsets[:-1], ord(" "))
    sizes = np.diff(offsets) + 1
    n_chunks = -(-sizes // _WORD_CHUNK_BYTES)
    word_idx = np.repeat(np.arange(len(words)), n_chunks)
    chunk_pos = ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_starts = sizes_to_offsets(sizes)[word_idx] + chunk_pos * _WORD_CHUNK_BYTES
    overlap_idx = np.flatnonzero(chunk_pos)
    chunk_idx = np.append(np.arange(len(chunk_starts)), overlap_idx)
    sign = np.repeat([1, -1], [len(chunk_starts), len(overlap_idx)])
    starts = (chunk_starts - np.sign(chunk_pos) * _CHUNK_OVERLAP_BYTES)[chunk_idx]
    lengths = (
        np.append(
            chunk_starts + np.diff(chunk_starts, append=len(data)),
            chunk_starts[overlap_idx],
        )
        - starts
    )
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_slice in slice_by_size(lengths[longest_first], _MAX_LATTICE_BYTES):
        batch_idx = longest_first[batch_slice]
        yield word_idx[chunk_idx[batch_idx]], sign[batch_idx], Lattice(
            vocabulary, data, starts[batch_idx], lengths[batch_idx]
        )
