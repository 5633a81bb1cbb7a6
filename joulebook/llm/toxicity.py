"""A fastText-style toxicity classifier: averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams, so a misspelled word shares most of its vectors
with the correct spelling. The embeddings and the output layer are trained jointly.

Insults make up only 1-2% of an abusive text, so giving every n-gram a vector would dilute their signal. Spark
therefore first counts n-grams by class, and only those whose rates differ significantly get their own embedding. The
rest share one out-of-vocabulary (OOV) embedding. The resulting features are small enough to train on in a single
process. Scoring is a scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from joulebook.functions.expressions import exprs, number
from joulebook.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    ranges,
    iter_text_slices,
    sanitize_utf8_text,
    build_bag_of_words,
)
from joulebook.llm.corpus import in_fold, read_corpus
from joulebook.llm.subwords import hash_subwords
from joulebook.operators.reshape import union_all
from joulebook.sources.scratch import checkpoint_rows

TOXICITY_THRESHOLD = 0.5
# Smoothing: pad every bag with this many OOV subwords so that a single trigram cannot dominate a short text.
PADDING = 200

# Critical value for the G-test, at a p-value of about 1e-5.
_MIN_G_STATISTIC = 20
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
# Training materialises one row per subword in a slice, which uses about 100 times the memory of the text.
_TRAINING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `embeddings` has one row per subword key in `dictionary`, plus a final OOV row."""

    dictionary: pd.Index
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add `score`, the probability that the full `text` is toxic, and `predicted`, a 0/1 label.

        A score equal to the threshold counts as toxic. Null texts and texts with no words score the same as all-OOV
        text. Duplicate rows and rows without an id are kept. Existing `score` and `predicted` columns are
        overwritten, and all other columns pass through.
        """
        scored = docs.withColumn("score", self._probability())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that `score` would predict as toxic, leaving the rest unchanged."""
        return docs.where(self._probability() < threshold)

    def _probability(self) -> Column:
        return apply_text_udf(self._predict, "score double")["score"]

    def _predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Score a batch of texts. The output layer is linear, so it is applied to the embeddings before averaging."""
        bag = build_bag_of_words(texts)
        word_idx, feature_idx, subword_counts = _lookup_subwords(
            self.dictionary, bag.distinct
        )
        margins = self.embeddings @ np.diff(self.weights).ravel()
        margin_above_oov = np.bincount(
            word_idx, margins[feature_idx] - margins[-1], len(subword_counts)
        )
        mean_margin = margins[-1] + bag.sum_by_text(margin_above_oov) / (
            bag.sum_by_text(subword_counts) + PADDING
        )
        return {"score": _positive_class_probability(mean_margin + np.diff(self.bias))}


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 8000,
    dictionary_size: int = 2048,
    dimensions: int = 16,
    epochs: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on the `text` of documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `examples_per_class` documents per class are sampled by a hash of the id. Each is collected to the driver
    as at most `dictionary_size` subword frequencies. Other labels and null texts are ignored, and identical texts are
    deduplicated using their majority label. With no toxic examples, the model predicts no text as toxic.
    """
    examples = checkpoint_rows(
        _sample_training_examples(docs, labels, examples_per_class, seed)
    )
    dictionary = _select_discriminative_subwords(examples, dictionary_size)
    schema = "toxic int, draw bigint, slots array<int>, shares array<float>"
    features = (
        examples.mapInArrow(partial(_build_subword_features, dictionary), schema)
        .toArrow()
        .sort_by("draw")
    )
    return ToxicityModel(
        dictionary,
        *_fit_classifier(features, len(dictionary), dimensions, epochs, seed),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int, seed: int
) -> DataFrame:
    matched_labels = labels.select("doc_id", col("toxic").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = union_all(
        matched_labels.where(f"toxic = {label}")
        .distinct()
        .orderBy(sample_hash)
        .limit(examples_per_class)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .select(sanitize_utf8_text(), "toxic")
    )
    return (
        texts.groupBy("text")
        .agg(expr("int(avg(toxic) >= 0.5) AS toxic"))
        .withColumn("draw", xxhash64("text"))
    )


def _select_discriminative_subwords(examples: DataFrame, limit: int) -> pd.Index:
    """Return the keys of the subwords whose frequency differs most significantly between classes, by a G-test."""
    partial_counts = examples.mapInArrow(
        _count_subwords_by_class, "key bigint, clean bigint, toxic bigint"
    )
    counts = checkpoint_rows(
        partial_counts.groupBy("key").agg(
            *exprs("sum(clean) AS clean", "sum(toxic) AS toxic")
        )
    )
    totals = (
        counts.selectExpr("sum(clean) AS clean", "sum(toxic) AS toxic").first().asDict()
    )
    if not all(totals.values()):
        return pd.Index([], np.int64)
    g_terms = (
        f"if({name} > 0, 2 * {name} * ln({name} / (clean + toxic) / {number(total / sum(totals.values()))}), 0)"
        for name, total in totals.items()
    )
    significant = counts.selectExpr("key", f"{' + '.join(g_terms)} AS g").where(
        f"g > {_MIN_G_STATISTIC}"
    )
    return pd.Index(
        [key for key, _ in significant.orderBy(desc("g"), "key").take(limit)], np.int64
    )


def _count_subwords_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count subwords by class. Each word counts once per text, so no single text can make it significant."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], _TRAINING_SLICE_BYTES):
            bag = build_bag_of_words(texts)
            if len(bag.word):
                text_idx, word_idx = np.divmod(
                    pd.unique(bag.text * len(bag.distinct) + bag.word),
                    len(bag.distinct),
                )
                flat_idx = 2 * word_idx + batch["toxic"][row_slice].to_numpy()[text_idx]
                clean_counts, toxic_counts = (
                    np.bincount(flat_idx, minlength=2 * len(bag.distinct))
                    .reshape(-1, 2)
                    .T.astype(np.int32)
                )
                count_batches = (
                    {
                        "key": keys,
                        "clean": clean_counts[idx],
                        "toxic": toxic_counts[idx],
                    }
                    for idx, keys in hash_subwords(bag.distinct)
                )
                by_key = pa.Table.from_batches(
                    map(pa.record_batch, count_batches)
                ).group_by("key", use_threads=False)
                sums = by_key.aggregate([("clean", "sum"), ("toxic", "sum")])
                yield from sums.rename_columns(
                    {"clean_sum": "clean", "toxic_sum": "toxic"}
                ).to_batches()


def _lookup_subwords(
    dictionary: pd.Index, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and feature indices of in-dictionary subwords, sorted by word, and each word's subword count."""
    subword_counts = np.zeros(len(words), np.int64)
    matches = [np.empty((2, 0), np.int64)]
    for word_idx, keys in hash_subwords(words):
        np.add.at(subword_counts, word_idx, 1)
        feature_idx = dictionary.get_indexer(keys)
        matches.append([word_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]])
    word_idx, feature_idx = np.concatenate(matches, axis=1)
    order = np.argsort(word_idx, kind="stable")
    return word_idx[order], feature_idx[order], subword_counts


def _build_subword_features(
    dictionary: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each example as a sparse vector of dictionary indices (`slots`) and relative frequencies (`shares`)."""
    n_features = len(dictionary) + 1
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], _TRAINING_SLICE_BYTES):
            bag = build_bag_of_words(texts)
            word_idx, word_features, subword_counts = _lookup_subwords(
                dictionary, bag.distinct
            )
            match_counts = np.bincount(word_idx, minlength=len(subword_counts))
            feature_idx = word_features[
                ranges(sizes_to_offsets(match_counts)[bag.word], match_counts[bag.word])
            ]
            flat_idx, counts = np.unique(
                np.repeat(bag.text, match_counts[bag.word]) * n_features + feature_idx,
                return_counts=True,
            )
            text_idx, feature_idx = np.divmod(flat_idx, n_features)
            frequencies = counts / (bag.sum_by_text(subword_counts)[text_idx] + PADDING)
            offsets = sizes_to_offsets(
                np.bincount(text_idx, minlength=len(texts))
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"][row_slice],
                    "draw": batch["draw"][row_slice],
                    "slots": pa.ListArray.from_arrays(
                        offsets, feature_idx.astype(np.int32)
                    ),
                    "shares": pa.ListArray.from_arrays(
                        offsets, frequencies.astype(np.float32)
                    ),
                }
            )


def _fit_classifier(
    features: pa.Table, vocab_size: int, dimensions: int, epochs: int, seed: int
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias by minimising cross-entropy with full-batch Adam."""
    labels = features["toxic"].to_numpy()
    example_idx = pc.list_parent_indices(features["slots"].combine_chunks()).to_numpy()
    feature_idx = pc.list_flatten(features["slots"]).to_numpy().astype(np.intp)
    frequencies = pc.list_flatten(features["shares"]).to_numpy()
    oov_frequencies = 1 - np.bincount(example_idx, frequencies, len(labels))

    rng = np.random.default_rng(seed)
    parameters = [
        np.zeros((vocab_size + 1, dimensions)),
        rng.normal(0, 1, (dimensions, 2)),
        np.array([1.0, -1.0]),
    ]
    embeddings, weights, bias = parameters
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for epoch in range(1, epochs + 1):
        margins = embeddings @ np.diff(weights).ravel()
        mean_margin = (
            np.bincount(example_idx, frequencies * margins[feature_idx], len(labels))
            + oov_frequencies * margins[-1]
        )
        errors = _positive_class_probability(mean_margin + np.diff(bias)) - labels
        margin_grads = np.append(
            np.bincount(feature_idx, frequencies * errors[example_idx], vocab_size),
            oov_frequencies @ errors,
        )
        logit_grads = np.outer(margin_grads, [-1, 1])
        gradients = [
            logit_grads @ weights.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ logit_grads + _WEIGHT_DECAY * weights,
            errors.sum() * np.array([-1, 1]),
        ]
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step = (
                first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-12)
            )
            param -= _LEARNING_RATE * (1 - (epoch - 1) / epochs) * step
    return parameters


def _positive_class_probability(margins: np.ndarray) -> np.ndarray:
    """Return the two-class softmax probability of the positive class, given the difference between the logits."""
    return np.exp(-np.logaddexp(0, -margins))


def train_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a classifier on the labelled documents in a corpus directory, holding out one of five folds."""
    return train_toxicity(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").where(~in_fold(0, 5)),
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. `held_out` flags documents whose labels were excluded from training."""
    scored = train_corpus_model(spark, data_dir).score(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )
