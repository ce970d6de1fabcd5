"""Benchmark decontamination: find training documents that share n-grams with benchmark items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column
from prevalens.llm.corpus import (
    DOCUMENT_KEY,
    drop_documents,
    join_by_document,
    broadcast_if_small,
    store,
)
from prevalens.llm.phrase_index import PhraseIndex, split_words
from prevalens.sources.scratch import Measured, checkpoint_with_metrics, scratch_path

NGRAM_SIZE = 10


def build_benchmark_ngrams(
    benchmark: DataFrame,
    size: int = NGRAM_SIZE,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the distinct n-grams of ``size`` ``words`` per string ``item_id``. Shorter items yield one n-gram.

    Identical n-grams share a ``phrase_id``, the hash of their words. Items with no words yield no rows.
    """
    if size < 1:
        raise ValueError("size must be positive")
    items = benchmark.select(
        to_column(id_col).cast("string").alias("item_id"),
        split_words(text_col).alias("words"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    ngram_col = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, size))
    ).alias("words")
    ngrams = items.where(F.size("words") > 0).select("item_id", ngram_col).distinct()
    return ngrams.withColumn("phrase_id", F.xxhash64(F.array_join("words", " ")))


def build_contamination_report(index: PhraseIndex, ngrams: DataFrame) -> DataFrame:
    """Report each indexed row's overlap with the n-grams from :func:`build_benchmark_ngrams`.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (matched items,
    sorted as strings) and ``contaminated``. Null or empty text has no words and is never flagged, and
    an empty benchmark flags nothing. Rows with null or duplicate ids are evaluated on their own text.
    Items sharing an id count as one; an item with a null id still flags documents but is not listed.
    """
    ngrams = checkpoint_with_metrics(ngrams)
    matches = _matches(index, ngrams)
    end = F.col("start") + F.col("length")
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_window)), F.lit(0)
    )
    hit_counts = (
        matches.withColumn("new", new_word_count)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("new").alias("n_hit"))
    )

    matched_phrases = matches.select(*DOCUMENT_KEY, "phrase_id").distinct()
    matched_items = matched_phrases.join(
        broadcast_if_small(ngrams.select("phrase_id", "item_id")), "phrase_id"
    )
    items_by_doc = matched_items.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    overlap_stats = join_by_document(hit_counts, items_by_doc.hint("merge"), "inner")
    return join_by_document(
        index.documents(), overlap_stats.hint("merge"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, ngrams: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows containing any n-gram from :func:`build_benchmark_ngrams`, preserving all input columns."""
    index = PhraseIndex.build(
        docs, scratch_path(docs.sparkSession, "postings"), id_col, text_col
    )
    return drop_documents(
        docs, _matches(index, checkpoint_with_metrics(ngrams)), id_col, text_col
    )


def _matches(index: PhraseIndex, ngrams: Measured) -> DataFrame:
    return store(index.search(ngrams.table.select("phrase_id", "words").distinct()))
