"""CLI entry point: ``python -m prevalens.llm <command> INPUT OUTPUT`` applies one operator to a Parquet table."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from prevalens.llm import bpe
from prevalens.llm.chunk_dedup import remove_duplicate_chunks
from prevalens.llm.decontamination import build_benchmark_ngrams, drop_contaminated
from prevalens.llm.exact_dedup import drop_exact_duplicates
from prevalens.llm.licenses import scan_licenses
from prevalens.llm.main_text import extract_main_text, fit_block_labeller
from prevalens.llm.near_dedup import drop_near_duplicates
from prevalens.llm.quality import drop_low_quality, fit_quality_model
from prevalens.llm.sharding import balance_shards, write_shards
from prevalens.llm.suffix_dedup import remove_duplicate_substrings
from prevalens.session import build_session


def _extract_text(pages: DataFrame) -> DataFrame:
    return extract_main_text(pages, fit_block_labeller(pages))


def _filter_quality(docs: DataFrame) -> DataFrame:
    return drop_low_quality(docs, fit_quality_model(docs))


def _decontaminate(docs: DataFrame, benchmark: str) -> DataFrame:
    return drop_contaminated(
        docs, build_benchmark_ngrams(docs.sparkSession.read.parquet(benchmark))
    )


def _encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    return bpe.encode(docs, bpe.read_ranks(vocabulary))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prevalens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, operator: Callable[..., DataFrame] | None, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "input",
            help="a Parquet table with doc_id and text, or with page_id, url and html",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(operator=operator)
        return subparser

    add_command("extract", _extract_text, "Extract the article of each web page.")
    add_command("licenses", scan_licenses, "Label documents with their licences.")
    add_command("quality", _filter_quality, "Drop junk documents.")
    add_command("exact-dedup", drop_exact_duplicates, "Keep one document of each text.")
    add_command(
        "near-dedup",
        drop_near_duplicates,
        "Keep one document of each group of near copies.",
    )
    add_command(
        "chunk-dedup",
        remove_duplicate_chunks,
        "Remove passages that stand earlier in the corpus.",
    )
    add_command(
        "suffix-dedup",
        remove_duplicate_substrings,
        "Remove all occurrences of repeated 200-byte strings.",
    )
    decontaminate = add_command(
        "decontaminate",
        _decontaminate,
        "Drop documents with passages of benchmark items.",
    )
    decontaminate.add_argument(
        "--benchmark", required=True, help="a Parquet table with item_id and text"
    )
    encode = add_command("encode", _encode, "Turn texts into token ids.")
    encode.add_argument("--vocabulary", required=True, help="a .tiktoken file of ranks")
    shard = add_command(
        "shard", None, "Write the documents as shards of near equal bytes."
    )
    shard.add_argument("--shards", type=int, required=True)
    shard.add_argument(
        "--map",
        dest="map_path",
        required=True,
        help="the folder that keeps the slot map's versions",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    operator = options.pop("operator")
    output_path = options.pop("output")
    input_df = (SparkSession.getActiveSession() or build_session()).read.parquet(
        options.pop("input")
    )
    if operator is None:
        slot_map, _ = balance_shards(input_df, **options)
        write_shards(input_df, slot_map, output_path)
    else:
        operator(input_df, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
