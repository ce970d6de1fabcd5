"""Main-text extraction from HTML using a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks. A block's features are its encoded tag path, a hashed
bag of words and a few numeric statistics. A bidirectional LSTM runs over the whole sequence and labels
each block as article or boilerplate, so every prediction uses the surrounding blocks as context.

No manual labels are needed. The model is trained on a sample of pages weakly labelled from their semantic
markup, where present; on the same pages with that markup stripped, so it does not depend on those hints;
and on synthetic layouts filled with text from the sample.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column
from prevalens.llm.bytewise import ALPHANUMERIC_MASK, TextBatch, split_batches
from prevalens.llm.corpus import text_as_bytes
from prevalens.llm.html_blocks import (
    BLOCK_TAGS,
    CONTENT_ROLES,
    ROLE_TAGS,
    ROLE_WORDS,
    Block,
    Path,
    extract_leaf_blocks,
)
from prevalens.llm.lstm import BiLstm, Example, train
from prevalens.llm.page_layouts import SyntheticPageGenerator

# Limits on the number and size of pages sampled to train the labeller.
MAX_TRAINING_PAGES = 128
MAX_TRAINING_PAGE_BYTES = 256 * 1024
_SYNTHETIC_PAGE_COUNT = 1024
_WORD_HASH_BUCKETS = 64

_PATH_FEATURE_NAMES = [
    *(f"in {tag}" for tag in BLOCK_TAGS),
    *(f"leaf {tag}" for tag in ["", *BLOCK_TAGS]),
    *(f"role {role}" for role in ROLE_WORDS),
]
_PATH_FEATURE_INDEX = {name: index for index, name in enumerate(_PATH_FEATURE_NAMES)}
_SEMANTIC_TAGS = frozenset(" ".join(ROLE_TAGS.values()).split())


def fit_block_labeller(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, html_col: str = "html"
) -> BiLstm:
    """Fit the labeller on at most ``max_pages`` pages, sampled deterministically by a hash of their HTML.

    If the input is empty, the labeller is trained on synthetic layouts only.
    """
    eligible_df = pages.select(text_as_bytes(html_col).alias("data")).where(
        F.length("data").between(1, MAX_TRAINING_PAGE_BYTES)
    )
    eligible_df = eligible_df.withColumn("draw", F.xxhash64("data"))
    sample_keys_df = (
        eligible_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    sample = (
        eligible_df.join(F.broadcast(sample_keys_df), "draw", "semi")
        .dropDuplicates(["draw"])
        .collect()
    )
    return train_block_labeller(
        [_decode_utf8(row.data) for row in sorted(sample, key=lambda row: row.draw)]
    )


def train_block_labeller(sample: Sequence[str]) -> BiLstm:
    """Train the labeller on a small in-memory sample of HTML pages."""
    labelled = [
        (blocks, _infer_markup_labels(blocks))
        for blocks in map(extract_leaf_blocks, sample)
        if blocks
    ]
    stripped = [
        ([_strip_markup_hints(block) for block in blocks], labels)
        for blocks, labels in labelled
    ]
    generator = SyntheticPageGenerator(
        [block.text for blocks, _ in labelled for block in blocks]
    )
    synthetic = [generator.page() for _ in range(_SYNTHETIC_PAGE_COUNT)]
    return train(
        [
            Example(_extract_features([blocks]), np.float32(labels))
            for blocks, labels in labelled + stripped + synthetic
        ]
    )


def label_blocks(
    labeller: BiLstm, pages: Sequence[Sequence[Block]]
) -> list[np.ndarray]:
    """Return a boolean mask of the article blocks for each page."""
    lengths = np.array([len(blocks) for blocks in pages])
    logits = (
        labeller.logits(_extract_features(pages), lengths)
        if lengths.any()
        else np.empty(0)
    )
    return np.split(logits > 0, np.cumsum(lengths)[:-1])


def extract_articles(labeller: BiLstm, pages: Sequence[str]) -> list[str]:
    """Return the article text of each page, with blocks in document order and separated by blank lines."""
    parsed = list(map(extract_leaf_blocks, pages))
    articles = map(compress, parsed, label_blocks(labeller, parsed))
    return ["\n\n".join(block.text for block in article) for article in articles]


def extract_main_text(
    pages: DataFrame,
    labeller: BiLstm,
    keep_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ``keep_cols``, the article ``text`` extracted from its full HTML, and its length ``n_chars``.

    The text is empty if the HTML is null or empty, or the page has no article. Rows are processed
    independently, so ids and URLs may be null or duplicated. No shuffle is required.
    """
    passthrough_cols = [
        to_column(name).alias(f"_{i}") for i, name in enumerate(keep_cols)
    ]
    input_df = pages.select(*passthrough_cols, text_as_bytes(html_col).alias("data"))

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 21):
            texts = extract_articles(
                labeller, list(map(_decode_utf8, batch["data"].to_pylist()))
            )
            yield batch.drop_columns("data").append_column(
                "text", pa.array(texts, pa.string())
            )

    extracted_df = input_df.mapInArrow(
        extract_batches, input_df.drop("data").schema.add("text", "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long")).toDF(
        *keep_cols, "text", "n_chars"
    )


def _decode_utf8(data: bytes) -> str:
    return data.decode("utf-8", "replace")


def _infer_markup_labels(blocks: Sequence[Block]) -> list[float]:
    """Infer a weak label for each block from the page's markup: 1 for article, 0 for boilerplate, NaN if unknown."""

    def is_boilerplate(path: Path) -> bool:
        is_headline = path.leaf == "h1" and "article" in path.roles
        return bool(path.roles - CONTENT_ROLES - ({"header"} if is_headline else set()))

    page_roles = {
        role
        for block in blocks
        if not is_boilerplate(block.path)
        for role in block.path.roles
    }
    container = next((role for role in ("article", "main") if role in page_roles), None)
    return [
        (
            0
            if is_boilerplate(b.path)
            else np.nan if container is None else container in b.path.roles
        )
        for b in blocks
    ]


def _strip_markup_hints(block: Block) -> Block:
    """Return a copy of the block with its roles removed and semantic tags replaced by ``div``."""
    path = block.path
    leaf, *tags = (
        "div" if tag in _SEMANTIC_TAGS else tag for tag in (path.leaf, *path.tags)
    )
    return block._replace(path=Path(leaf, frozenset(tags), frozenset(), path.depth))


def _encode_path(path: Path) -> np.ndarray:
    names = [
        f"leaf {path.leaf}",
        *(f"in {tag}" for tag in path.tags),
        *(f"role {role}" for role in path.roles),
    ]
    vector = np.zeros(len(_PATH_FEATURE_INDEX))
    vector[[_PATH_FEATURE_INDEX[name] for name in names]] = 1
    return np.append(
        vector, [2 * bool(path.roles - CONTENT_ROLES), min(path.depth, 8) / 8, 1]
    )


def _extract_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build one feature row per block: tag path, hashed term frequencies, length, link density and DOM position."""
    blocks = list(chain(*pages))
    block_texts, paths, link_densities, levels_ascended = zip(*blocks)
    path_ids = {path: path_id for path_id, path in enumerate(set(paths))}
    path_vectors = np.float32([_encode_path(path) for path in path_ids])[
        [path_ids[path] for path in paths]
    ]

    texts = TextBatch([text.encode() for text in block_texts], lower=True)
    words = texts.words(ALPHANUMERIC_MASK)
    buckets = (
        texts.hashes(words.starts, words.ends) & np.uint64(_WORD_HASH_BUCKETS - 1)
    ).view(np.int64)
    counts = np.bincount(
        words.owners() * _WORD_HASH_BUCKETS + buckets,
        minlength=len(blocks) * _WORD_HASH_BUCKETS,
    )
    word_vectors = counts.reshape(-1, _WORD_HASH_BUCKETS) / (
        words.counts()[:, None] + 4
    )

    ends_sentence = np.isin(texts.bytes[texts.ends - 1], list(b".!?"))
    log_length = np.log1p(np.minimum(words.counts(), 200)) / 4
    page_indices = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    page_fraction = (texts.ends - texts.starts) / np.bincount(
        page_indices, texts.ends - texts.starts
    )[page_indices]
    block_stats = [
        log_length,
        2 * page_fraction,
        link_densities,
        ends_sentence,
        np.minimum(levels_ascended, 4) / 2,
    ]
    return np.hstack(
        [path_vectors, word_vectors, np.transpose(block_stats)], dtype=np.float32
    )
