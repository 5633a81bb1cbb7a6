"""Language identification with unigram models marginalised over segmentations.

All languages share one public vocabulary, each with its own piece probabilities. A text is assigned the language
with the highest probability summed over all segmentations. Prediction is a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from joulebook.llm.batches import LARGE_SLICE_BYTES, apply_text_udf, build_bag_of_words
from joulebook.llm.corpus import in_fold, read_corpus, resolve_tokenizer_path
from joulebook.llm.lattice import (
    VOCABULARY_FILE,
    Vocabulary,
    fit_piece_log_probs,
    read_vocabulary,
    compute_word_log_likelihoods,
)
from joulebook.llm.word_counts import count_words
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import create_literal_table

UNDETERMINED_LANGUAGE = "und"
# Each task holds a languages-by-pieces matrix in memory. More labels than this suggests the wrong column was used.
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a log prior and a row of piece log probabilities for each of `languages`."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each row's full `text` as `lang_pred`, and its posterior as `score`.

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no
        languages. Ties go to the first language in code point order. Duplicate rows and rows with a null ID are
        kept. Existing `lang_pred` and `score` columns are overwritten; other columns pass through.
        """
        prediction = apply_text_udf(
            self._predict, "lang_pred string, score double", LARGE_SLICE_BYTES
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def _predict(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            bag = build_bag_of_words(texts.filter(has_letter))
            word_scores = compute_word_log_likelihoods(
                self.vocabulary, self.log_probs, pc.utf8_lower(bag.distinct)
            )
            log_joint = (
                np.column_stack([bag.sum_by_text(values) for values in word_scores])
                + self.log_priors
            )
            best_idx[has_letter] = log_joint.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                best_idx
            ),
            "score": score,
        }


def train_language_identifier(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    texts_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Train a language identifier on the `lang` and `text` columns, ignoring rows where either is null.

    Languages with more than `texts_per_language` texts are downsampled to about that many by text hash.
    Duplicate texts count once in the sample, the sampling rate and the prior, so that a heavily duplicated text
    cannot dominate its language.
    """
    vocabulary = read_vocabulary(
        vocabulary_path or resolve_tokenizer_path(VOCABULARY_FILE)
    )
    labelled = docs.selectExpr("CAST(lang AS string)", "CAST(text AS string)").dropna()
    distinct_hashes = labelled.select("lang", xxhash64("text")).distinct()
    counts_by_lang = dict(
        sorted(distinct_hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    n_texts = np.array(list(counts_by_lang.values()), np.int64)
    model_lookup = create_literal_table(
        docs.sparkSession,
        {"model": "int", "lang": "string", "size": "bigint"},
        [
            (model_id, *lang_and_count)
            for model_id, lang_and_count in enumerate(counts_by_lang.items())
        ],
    )
    sample = labelled.join(broadcast(model_lookup), "lang").filter(
        f"pmod(xxhash64(text), size) < {texts_per_language}"
    )
    word_counts = checkpoint_rows(
        count_words(sample.select("model", "text").distinct(), pc.utf8_lower)
    )
    # End-of-text tokens carry no information about the language, so they are not counted.
    log_probs = fit_piece_log_probs(
        word_counts, vocabulary, np.zeros_like(n_texts), iterations
    )
    return LanguageIdentifier(
        vocabulary, list(counts_by_lang), np.log(n_texts / n_texts.sum()), log_probs
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the corpus and predict every document's language. The other 25% is flagged `held_out`."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    identifier = train_language_identifier(docs.filter("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")
