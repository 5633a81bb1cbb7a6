"""Likelihood scoring of texts with a subword lattice model and a word-level unigram baseline.

The lattice model is initialised from an existing vocabulary's scores and re-estimated from the word counts of
all training texts. A text's score is marginalised over all of its segmentations (see `lattice`).

The word counts grow with the corpus, so they stay in a DataFrame. Only the most frequent words are shipped to the
tasks, which keeps them from skewing the join that looks up all other words. Both lookups are exact.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from joulebook.functions.expressions import exprs, number
from joulebook.llm.batches import (
    LARGE_SLICE_BYTES,
    sizes_to_offsets,
    apply_text_udf,
    build_bag_of_words,
)
from joulebook.llm.corpus import (
    WORD_PATTERN,
    in_fold,
    read_corpus,
    resolve_tokenizer_path,
)
from joulebook.llm.lattice import (
    END,
    VOCABULARY_FILE,
    Vocabulary,
    fit_piece_log_probs,
    read_vocabulary,
    compute_word_log_likelihoods,
)
from joulebook.llm.word_counts import count_words
from joulebook.sources.scratch import checkpoint_rows

MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 64

# DuckDB has no built-in `crc32`, so it must be registered on the connection.
WORD_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(CAST(doc_id AS VARCHAR)) % 5 = 1 AS held_out,
           translate(word, '{ascii_uppercase}', '{ascii_lowercase}') AS token
    FROM documents, unnest(list_append(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}'), '')) AS words(word)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

_SMOOTHING = 0.5
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, gain double, score double, rare array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities, plus the `count` of each `word` in the `n_texts` training texts."""

    vocabulary: Vocabulary
    log_probs: np.ndarray
    words: DataFrame
    n_texts: int

    def score(
        self, docs: DataFrame, max_common_words: int = MAX_COMMON_WORDS
    ) -> DataFrame:
        """Return each row's `doc_id`, the log10 probability of its full text as `score`, and token statistics.

        Tokens are the ASCII-lowercased words plus one end-of-text token. `n_tokens` counts them, `n_known` counts
        those seen in training, and `train_tokens` is the total number of training tokens. `base_score` is the log10
        probability under a word unigram model with add-0.5 smoothing. A null or blank text has only the end-of-text
        token. Duplicate rows and rows with a null ID are scored normally, other columns are ignored, and empty
        input produces an empty result. Up to `max_common_words` words of at most `MAX_COMMON_WORD_BYTES` bytes are
        shipped to the tasks; this limit does not affect the result.
        """
        n_distinct, n_words = self.words.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        train_tokens = n_words + self.n_texts
        vocab_size = n_distinct + (self.n_texts > 0)
        oov_log_prob = number(
            np.log10(_SMOOTHING / (train_tokens + _SMOOTHING * (vocab_size + 1)))
        )

        score_fn = partial(
            _compute_partial_scores,
            self.vocabulary,
            self.log_probs,
            self._commonest(max_common_words),
            self.n_texts,
        )
        score_struct = apply_text_udf(
            score_fn, _PARTIAL_SCORE_SCHEMA, LARGE_SLICE_BYTES
        ).alias("parts")
        partial_scores = docs.select("doc_id", score_struct).select("doc_id", "parts.*")
        indexed_scores = checkpoint_rows(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_word_stats = (
            indexed_scores.selectExpr("row", "explode(rare) AS word")
            .join(self.words.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                *exprs(
                    "count(*) AS rare_known",
                    f"sum(log10(1 + count / {number(_SMOOTHING)})) AS rare_gain",
                )
            )
        )
        return indexed_scores.join(rare_word_stats, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"n_tokens * {oov_log_prob} + gain + coalesce(rare_gain, 0) AS base_score",
            "score",
        )

    def _commonest(self, limit: int) -> pa.Table:
        """Collect all short words whose count meets a power-of-two threshold chosen to return at most `limit` words."""
        short_words = self.words.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
        bucketed = short_words.withColumn("band", floor(log2("count")))
        cutoff_bucket = -1
        for bucket, size in sorted(
            bucketed.groupBy("band").count().collect(), reverse=True
        ):
            limit -= size
            if limit < 0:
                cutoff_bucket = bucket
                break
        return (
            bucketed.filter(col("band") > cutoff_bucket)
            .select("word", "count")
            .toArrow()
            .combine_chunks()
        )


def train_language_model(
    docs: DataFrame, vocabulary_path: str | None = None, iterations: int = 2
) -> LanguageModel:
    """Count the words in the `text` column and fit the piece probabilities to those counts.

    With empty input or zero `iterations`, the probabilities equal the vocabulary prior.
    """
    vocabulary = read_vocabulary(
        vocabulary_path or resolve_tokenizer_path(VOCABULARY_FILE)
    )
    word_counts = checkpoint_rows(
        count_words(docs.selectExpr("0 AS model", "text"), pc.ascii_lower)
    )
    n_texts = docs.count()
    log_probs = fit_piece_log_probs(
        word_counts, vocabulary, np.array([n_texts]), iterations
    )
    return LanguageModel(vocabulary, log_probs[0], word_counts.drop("model"), n_texts)


def _compute_partial_scores(
    vocabulary: Vocabulary,
    log_probs: np.ndarray,
    common: pa.Table,
    end_count: int,
    texts: pa.Array,
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each text's lattice score and the part of its baseline score that needs no join.

    `gain` is the log10 probability gain of the common words and end-of-text token over out-of-vocabulary tokens.
    `rare` lists the words that are not in `common`.
    """
    bag = build_bag_of_words(pc.ascii_lower(texts))
    log_likelihoods = (
        bag.sum_by_text(
            compute_word_log_likelihoods(vocabulary, log_probs[None], bag.distinct)[0]
        )
        + log_probs[END]
    )
    counts = (
        common["count"]
        .take(pc.index_in(bag.distinct, common["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[bag.word]
    n_words, n_rare = (
        np.bincount(text_idx, minlength=len(texts))
        for text_idx in (bag.text, bag.text[is_rare])
    )
    return {
        "n_tokens": n_words + 1,
        "n_known": n_words - n_rare + (end_count > 0),
        "gain": bag.sum_by_text(np.log10(1 + counts / _SMOOTHING))
        + np.log10(1 + end_count / _SMOOTHING),
        "score": log_likelihoods / np.log(10),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare).astype(np.int32),
            bag.distinct.take(bag.word[is_rare]),
        ),
    }


def run_lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the corpus and score every document. The other 20% is flagged `held_out`."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, 5)
    scores = train_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
