"""A DataFrame-based positional inverted index for exact phrase and proximity search.

The index stores a posting for every word of every document: the term, the document and the word's
position. It is partitioned by document, so building it requires no shuffle and the posting list of a
very frequent term is spread across all files. Posting lists are fetched by joining on the term, which
does not benefit from row order within a file, so postings are written unsorted: sorting would require
a task to hold many times the size of its input text. A search starts from the posting list of each
phrase's rarest term, subtracts that term's offset in the phrase from the positions, and intersects the
result with the posting lists of the second rarest term and then of the remaining terms.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prevalens.limits import BROADCAST_BYTES
from prevalens.llm.corpus import (
    DOCUMENT_KEY,
    fits_broadcast,
    document_key_columns,
    join_by_document,
    broadcast_if_small,
    store,
    text_or_empty,
)
from prevalens.operators.reshaping import union_all
from prevalens.sources.scratch import Measured, checkpoint_with_metrics

# Non-alphanumeric ASCII characters separate words; all other characters are part of a word.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Positions that differ only in this many low bits fall into the same position bucket.
_NEIGHBOURHOOD_BITS = 5


def split_words(text_col: str) -> Column:
    """Tokenize text into words, lowercasing only A-Z. Null text yields an empty array."""
    normalized = F.translate(
        text_or_empty(text_col),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _hash_term(word: Column | str) -> Column:
    """Hash a word to a 64-bit term, which is much faster to sort and join on than a string."""
    return F.xxhash64(word).alias("term")


@dataclass(frozen=True)
class PhraseIndex:
    """An index of stored ``postings``: ``term``, ``doc_id``, ``text_hash`` and the word's zero-based ``position``.

    Each document ends with a sentinel posting for the empty string, whose position is the word count.
    All postings of a row are in one ``file`` (a hash of the file name); filtering on it skips whole files.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
    ) -> "PhraseIndex":
        """Index every word of ``docs`` and write the postings to ``path``, appending to any existing index."""
        texts = docs.select(
            *document_key_columns(id_col, text_col),
            text_or_empty(text_col).alias("text")
        )
        words = texts.select(
            *DOCUMENT_KEY,
            F.posexplode(F.array_append(split_words("text"), "")).alias(
                "position", "word"
            )
        )
        postings = words.select(_hash_term("word"), *DOCUMENT_KEY, "position")
        postings.write.option("maxRecordsPerFile", 0).mode("append").parquet(
            path, compression="zstd"
        )
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        postings = spark.read.schema(
            "term long, doc_id long, text_hash long, position int"
        ).parquet(path)
        return cls(postings.withColumn("file", F.xxhash64("_metadata.file_name")))

    def documents(self) -> DataFrame:
        """Return every indexed row with its word count, ``n_words``."""
        sentinels = self.postings.where(F.col("term") == F.xxhash64(F.lit("")))
        return sentinels.select(
            *DOCUMENT_KEY, F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a unique ``phrase_id`` and a list of ``words``.

        Returns ``doc_id``, ``text_hash``, ``phrase_id``, the ``start`` position and the phrase's ``length``.
        Each word may be up to ``slop`` positions from its expected position relative to the rarest word,
        and ``start`` is derived from the rarest word. An empty phrase matches nothing.
        Rows with the same id and text are reported once.
        """
        terms = self._by_rarity(phrases)
        rarest = terms.where(F.col("rarity") == 0).select("term", "phrase_id", "offset")
        candidates = self.postings.join(broadcast_if_small(rarest), "term").select(
            *DOCUMENT_KEY,
            "file",
            "phrase_id",
            (F.col("position") - F.col("offset")).alias("start")
        )
        second_rarest = terms.where(
            F.col("rarity") == F.least(F.lit(1), F.col("length") - 1)
        )
        candidates = store(
            _intersect_postings(
                _expected_positions(candidates, second_rarest, slop),
                self._lists(second_rarest),
            ).distinct()
        )

        expected = _expected_positions(candidates.drop("offset", "length"), terms, slop)
        matches = _intersect_postings(
            expected, _prune_postings(self._lists(terms), expected)
        )
        match_counts = matches.groupBy(
            *DOCUMENT_KEY, "phrase_id", "start", "length"
        ).agg(F.count_distinct("offset").alias("n"))
        return match_counts.where("n = length").drop("n")

    def _lists(self, terms: Measured) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(
                checkpoint_with_metrics(terms.table.select("term").distinct())
            ),
            "term",
            "semi",
        )

    def _by_rarity(self, phrases: DataFrame) -> Measured:
        """Rank each phrase's words by frequency (``rarity`` 0 is the rarest), dropping phrases with unindexed terms."""
        words = phrases.selectExpr(
            "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, word)"
        )
        terms = checkpoint_with_metrics(
            words.select("phrase_id", "length", "offset", _hash_term("word"))
        )
        frequencies = checkpoint_with_metrics(
            self._lists(terms).groupBy("term").count()
        )
        phrase_window = Window.partitionBy("phrase_id")
        ranked = terms.table.join(broadcast_if_small(frequencies), "term").withColumns(
            {
                "rarity": F.row_number().over(phrase_window.orderBy("count", "offset"))
                - 1,
                "known": F.count("*").over(phrase_window),
            }
        )
        return checkpoint_with_metrics(
            ranked.where("known = length").drop("known", "count")
        )


def _expected_positions(candidates: DataFrame, terms: Measured, slop: int) -> DataFrame:
    """Compute the expected positions of the given phrase terms for each candidate match."""
    position = F.col("start") + F.col("offset")
    return candidates.join(
        broadcast_if_small(terms.select("phrase_id", "length", "offset", "term")),
        "phrase_id",
    ).withColumn(
        "position",
        F.explode(F.sequence(position - slop, position + slop)) if slop else position,
    )


def _intersect_postings(expected: DataFrame, postings: DataFrame) -> DataFrame:
    return join_by_document(
        expected, postings.hint("merge"), "semi", "position", "term"
    ).drop("position", "term")


def _prune_postings(postings: DataFrame, expected: DataFrame) -> DataFrame:
    """Drop postings far from any expected position before the shuffle. This removes most postings of frequent terms.

    If the position buckets do not fit in one broadcast, the files are processed in groups, each with its
    own buckets. Every file is still read only once.
    """
    buckets = checkpoint_with_metrics(
        expected.select("file", _place().alias("place")).distinct(),
        files=F.approx_count_distinct("file"),
    )
    if fits_broadcast(buckets):
        return _at(postings, buckets.select("place"))
    num_groups = min(
        buckets.metrics["files"],
        math.ceil(buckets.bytes / max(BROADCAST_BYTES.of(postings), 1)),
    )
    file_group = F.pmod("file", F.lit(num_groups))
    grouped_buckets = store(
        buckets.table.select(file_group.alias("group"), "place").orderBy(
            "group", "place"
        )
    )

    def prune_group(group_id: int) -> DataFrame:
        buckets_in_group = checkpoint_with_metrics(
            grouped_buckets.where(F.col("group") == group_id).select("place")
        )
        return store(
            _at(postings.where(file_group == group_id), buckets_in_group).drop("file")
        )

    return union_all([prune_group(group_id) for group_id in range(num_groups)])


def _at(postings: DataFrame, places: Measured) -> DataFrame:
    """Filter postings to the position buckets in ``places``, or return them all if filtering would need a shuffle."""
    return (
        postings.join(broadcast_if_small(places), _place() == F.col("place"), "semi")
        if fits_broadcast(places)
        else postings
    )


def _place() -> Column:
    return F.xxhash64(*DOCUMENT_KEY, F.shiftright("position", _NEIGHBOURHOOD_BITS))
