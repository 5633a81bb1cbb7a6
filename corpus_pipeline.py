"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input schema. Null, empty and very long texts, ties and empty tables are handled as documented by each
stage's operator. The second stage drops rows with a missing id and deduplicates ids. Source mixing then
intentionally upsamples documents under their original ids, and every copy is packed.

To write the sequences' token ids: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from joulebook.llm import line_dedup, mixing, packing, simhash, toxicity
from joulebook.llm.corpus import read_corpus
from joulebook.session import build_session
from joulebook.sources.scratch import write_and_read_back, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Each row is scored on its full text. Null and empty texts are kept; a score of exactly 0.5 counts as toxic.
    """
    return toxicity.train_corpus_model(spark, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated spans of lines and drop documents that become empty as a result.

    The occurrence in the document with the smallest id is kept. Texts that were already null or empty are unchanged.
    """
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null and blank texts share a fingerprint, so only one of them is kept.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that word counts per source match the cyclic weights 5, 2 and 1.

    A null source is assigned its weight last. Texts with no words are never sampled.
    """
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence.

    Every row is packed; a null or empty text yields only the end token. Only documents longer than a sequence
    are split.
    """
    return packing.pack(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


@contextmanager
def mixed_documents(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    """Yield the `documents` table after all stages but the last. The result is valid until the context exits.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back by the next stage.
    """
    docs = read_corpus(spark, sf_dir)
    with temporary_folder(spark, "corpus") as temp_dir:
        for name, stage in PIPELINE_STAGES[:-1]:
            docs = write_and_read_back(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        yield docs


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks, backed by a checkpoint."""
    _, last_stage = PIPELINE_STAGES[-1]
    with mixed_documents(spark, sf_dir) as docs:
        return last_stage(spark, docs, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Like `run_pipeline`, but write the training sequences, including token ids, to a new Parquet table."""
    with mixed_documents(spark, sf_dir) as docs:
        packing.sequences(packing.pack(docs, keep_ids=True)).write.parquet(output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to write the sequences to")
    arguments = parser.parse_args()
    write_sequences(
        build_session("corpus pipeline"), arguments.corpus, arguments.output
    )
