"""Predefined queries that run each operator with production settings on a full table in a data directory.

Each takes ``(spark, data_dir)``. Large outputs, such as token ids, are returned as digests. Where a
query can be expressed in plain SQL, a ``..._SQL`` constant holds the DuckDB equivalent.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.llm import bpe
from prevalens.llm.chunk_dedup import remove_duplicate_chunks
from prevalens.llm.corpus import read_table
from prevalens.llm.decontamination import (
    build_benchmark_ngrams,
    build_contamination_report,
)
from prevalens.llm.exact_dedup import find_exact_duplicates
from prevalens.llm.licenses import scan_licenses
from prevalens.llm.main_text import extract_main_text, fit_block_labeller
from prevalens.llm.minhash import MinHasher
from prevalens.llm.near_dedup import find_near_duplicates
from prevalens.llm.phrase_index import PhraseIndex
from prevalens.llm.quality import fit_quality_model, score_quality
from prevalens.llm.sharding import balance_shards
from prevalens.llm.suffix_dedup import remove_duplicate_substrings
from prevalens.sources.scratch import scratch_path

SHARD_COUNT = 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, map_path: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size; ``slot`` is its position in the shard."""
    documents_df = read_table(spark, data_dir, "documents")
    slot_map, manifest_df = balance_shards(
        documents_df, SHARD_COUNT, map_path or scratch_path(spark, "slot-map")
    )
    return manifest_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and summarise the result per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document by name or notice text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and ``kept`` flag from a classifier trained on the corpus's own weak labels."""
    documents_df = read_table(spark, data_dir, "documents")
    return score_quality(documents_df, fit_quality_model(documents_df))


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks that already occur earlier in the corpus."""
    return remove_duplicate_chunks(read_table(spark, data_dir, "documents")).drop(
        "removed"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_multilingual_ranks(tokenizer_dir),
        with_decoded=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_block_labeller(pages_df))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical row among its exact duplicates, after whitespace normalisation."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    index = PhraseIndex.build(
        read_table(spark, data_dir, "documents"), scratch_path(spark, "postings")
    )
    return build_contamination_report(
        index, build_benchmark_ngrams(read_table(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHasher(shingle_words=2)
    ).drop("text_hash")
