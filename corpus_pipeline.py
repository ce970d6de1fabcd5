"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Filtering stages return their rows unchanged, with all columns.
The first stage drops rows with no words. Deduplication keeps the row with the smallest id, and keeps
identical rows only once. Other columns may be null, and an empty table produces an empty result.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.llm import bpe
from prevalens.llm.corpus import read_table, store
from prevalens.llm.decontamination import build_benchmark_ngrams, drop_contaminated
from prevalens.llm.exact_dedup import drop_exact_duplicates
from prevalens.llm.near_dedup import drop_near_duplicates
from prevalens.llm.quality import drop_low_quality, fit_quality_model
from prevalens.llm.queries import load_multilingual_ranks
from prevalens.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on weak labels from the same corpus."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, build_benchmark_ngrams(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and the SHA-256 of the decoded bytes."""
    return bpe.encode(docs, load_multilingual_ranks(), with_decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
