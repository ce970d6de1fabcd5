"""Small test datasets. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.sources.tables import create_small_df

# Names that collide with the operators' internal columns.
CLASHING_NAMES = "data text_hash kept score digest row part node component shard size position term words _0".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words of synthetic sentences, about a third of them stop words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu ra se ti vo ñu zé chä wen tor lis".split()
    words, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice("the of and to in is that with".split())
            if rng.random() < 0.33
            else word
        )
        words.append(word.capitalize() if is_sentence_start else word)
        is_sentence_start = rng.random() < 0.08
        words[-1] += "." * is_sentence_start
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Null, empty, blank and very long texts; null, duplicate and extreme ids; duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, generate_prose(1, 80)),
    (5, generate_prose(1, 80)),
    (6, generate_prose(2, 80)),
    (6, generate_prose(3, 80)),
    (None, generate_prose(4, 80)),
    (None, generate_prose(2, 80)),
    (None, None),
    (-(2**63), generate_prose(5, 80)),
    (2**63 - 1, generate_prose(5, 80).replace(" ", "\n ")),
    (7, generate_prose(6, 120_000)),
    (8, "\0\x1f 日本語のテキスト\u00a0😀 İstanbul ǅ \u2028 end"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus all-null columns with colliding or dotted names."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(
        {name: F.lit(None).cast("string") for name in [*CLASHING_NAMES, "a.b"]}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as plain tuples in a deterministic order."""
    return sort_rows(zip(*df.select(*columns).toArrow().to_pydict().values()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
