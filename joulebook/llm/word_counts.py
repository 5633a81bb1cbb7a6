"""Word counts over a corpus."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from joulebook.llm.batches import split_words, iter_text_slices, sanitize_utf8_text


def count_words(
    texts: DataFrame, fold_case: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return the `count` of each `word` in the `text` column, grouped by the integer `model` column.

    Counts are pre-aggregated within each task before the shuffle, so frequent words do not cause skew.
    """
    partial_counts = texts.select(
        col("model").cast("int"), sanitize_utf8_text()
    ).mapInArrow(partial(_count, fold_case), "model int, word string, count bigint")
    return partial_counts.groupBy("model", "word").agg(F.sum("count").alias("count"))


def _count(
    fold_case: Callable[[pa.Array], pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        models = batch["model"].to_numpy()
        for model in np.unique(models):
            for _, texts in iter_text_slices(batch["text"].filter(models == model)):
                words, counts = split_words(texts)[0].value_counts().flatten()
                yield pa.record_batch(
                    {
                        "model": np.full(len(words), model),
                        "word": fold_case(words),
                        "count": counts,
                    }
                )
