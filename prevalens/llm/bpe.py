"""Byte-level BPE encoding and decoding of a text DataFrame, producing the same token ids as tiktoken.

The vocabulary is read once on the driver and serialized with the tasks. No shuffle is required.
"""

import base64
import gc
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from prevalens.functions.columns import to_column
from prevalens.llm.bpe_encoder import Decoder, Encoder
from prevalens.llm.bytewise import split_batches
from prevalens.llm.corpus import select_document_bytes, doc_id_column

_TEXT_BATCH_SIZE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and token ``ids``. Special tokens are not recognized.

    Null or empty text yields an empty list. Rows are encoded independently, regardless of their id.
    ``with_decoded`` also decodes the ids in the same pass and adds the bytes as ``decoded``.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = decoder = None
        for batch in split_batches(batches, 1 << 20):
            encoder = encoder or Encoder(ranks)
            result = {
                "doc_id": batch["doc_id"],
                "ids": encoder.encode_texts(batch["data"].to_pylist()),
            }
            if with_decoded:
                decoder = decoder or Decoder(ranks)
                result["decoded"] = decoder.decode_texts(result["ids"])
            yield pa.record_batch(result)
        # Workers are reused across tasks, and the encoder's caches form reference cycles that only the GC can free.
        del encoder
        gc.collect()

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return (
        select_document_bytes(docs, id_col, text_col)
        .drop("text_hash")
        .mapInArrow(encode_batches, schema)
    )


def decode(
    encoded: DataFrame,
    ranks: Mapping[bytes, int],
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes (null if the list is null or has a null or unknown id)."""
    decoder = Decoder(ranks)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_TEXT_BATCH_SIZE):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": decoder.decode_texts(batch["ids"]),
                    }
                )

    token_ids = encoded.select(
        doc_id_column(id_col), to_column(ids_col).cast("array<long>").alias("ids")
    )
    return token_ids.mapInArrow(decode_batches, "doc_id long, decoded binary")
