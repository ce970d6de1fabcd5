"""Small test tables of edge-case rows. All values, including the malformed CSV text, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from prevalens.sources import tables

TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]
HEADER = "YearStart,YearEnd,LocationDesc,Topic,Question,Data_Value,Education,Income,Race/Ethnicity"
MONTH_END = datetime(2025, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_CHOICES = {
    "year_start": [2010, 2015, 2019, 2023] * 5 + [2009, 2024, 0, None],
    "year_end": [2011, 2016, 2023] * 3 + [9999, None],
    "location_desc": ["Nation"] * 7
    + ["Aland", " ALAND\t", "\xa0aland", "Ölm", "ölm", "B, East", "---", "", "Z", None],
    "topic": ["Obesity"] * 8
    + ["body WEIGHT", "Weight Status", "weightlifting", "Sleep", "", None],
    "question": ["Share with high BMI"] * 4
    + [' "Overweight", adults ', "bmi", "NA", "long " * 400, "", None],
    "education": ["College graduate", "High school graduate", "Less than high school"]
    * 3
    + [
        "COLLEGE GRADUATE\u2003",
        "Some college or technical school",
        "Trade",
        "",
        " \t\xa0",
        "?!",
        None,
    ],
    "income": ["$15,000 - $24,999", "Under $15,000", "Unknown", "", None],
    "race_ethnicity": ["Group-A", "Añasco", "Not Specified", None],
}
_EDGE_CASE_VALUES = [
    0.0,
    -0.0,
    30.0,
    35.0,
    100.0,
    100.1,
    -5.0,
    480.0,
    nan,
    inf,
    -inf,
    None,
]
_FOOTNOTES = [
    None,
    None,
    "",
    "NA",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf\r",
    "slash\\",
    '"',
    '""',
]


def write_table(path: Path, table: tables.Table, rows: list) -> None:
    """Write rows to a single Parquet file. Each row is a tuple, or a dict that may omit columns."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, table.schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Disable Parquet statistics: they exclude NaN, and DuckDB would rely on them.
    pq.write_table(pa.Table.from_pylist(records, schema), path, write_statistics=False)


def write_tables(folder: Path, **rows: list) -> str:
    """Write all tables to `folder` and return its path. Unspecified tables are written empty."""
    for table in TABLES:
        write_table(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def make_estimate(**overrides) -> dict:
    """Build a raw row from defaults that pass every cleaning rule, then apply `overrides`."""
    return (
        {name: choices[0] for name, choices in _CHOICES.items()}
        | {"data_value": 31.0}
        | overrides
    )


def _make_estimates(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        row = {name: rng.choice(choices) for name, choices in _CHOICES.items()}
        typical_value = round(
            rng.gauss(
                24 + len(row["education"] or "") / 2 + len(row["income"] or "") / 6, 3
            ),
            0,
        )
        rows.append(
            row
            | {
                "data_value": (
                    rng.choice(_EDGE_CASE_VALUES)
                    if rng.random() < 0.15
                    else typical_value
                )
            }
        )
    return rows + rng.choices(rows, k=count // 10)


def _make_survey_rows(rng: random.Random) -> list[dict]:
    rows = (
        _make_estimates(rng, 500)
        + [make_estimate()] * 250
        + [make_estimate(location_desc="Lone", data_value=99.0)]
    )
    rows += [
        make_estimate(location_desc="No values", data_value=value)
        for value in (None, nan)
    ]
    rng.shuffle(rows)
    return [
        row | {"row_id": 7 * i - 900, "footnote": rng.choice(_FOOTNOTES)}
        for i, row in enumerate(rows)
    ]


def _make_survey_feed(rng: random.Random, survey_rows: list[dict]) -> list[dict]:
    estimates = (
        _make_estimates(rng, 200)
        + survey_rows[:40]
        + [make_estimate(location_desc="New", education="Doctorate")]
    )
    estimates += [make_estimate(data_value=0.0), make_estimate(data_value=-0.0)]
    delays = [
        timedelta(days, microseconds=micros)
        for days, micros in [(0, 0), (0, 1), (1, 0), (1, 1), (30, 0)]
    ]
    records = []
    for i, row in enumerate(estimates):
        published_at = MONTH_END - timedelta(hours=rng.choice([0, 0, 5, 13, 24, 800]))
        records.append(
            row
            | {
                "record_id": i,
                "published_at": published_at,
                "received_at": published_at + rng.choice(delays),
            }
        )
    records += rng.choices(records, k=40) + records[:1] * 100
    rng.shuffle(records)
    return records


def _make_survey_files() -> list[tuple]:
    valid_csv_body = "\n".join(
        f"20{10 + i % 14},2020,S{i % 3},Obesity,BMI,{25 + i % 17}.5,Level {i % 4},,"
        for i in range(2_100)
    )
    edge_case_lines = [
        '2015,2015," Aland ",Obesity,"a ""b"", c",30.0,College graduate,"$1,000",back\\slash\\',
        '"2015","2015","NA","Obesity","","31","N/A","NULL","None"',
        "",
        "FY21,2015.0,Aland,Obesity,q,31.5%,x,y,z",
        '3000000000,99999999999999999999,Aland,Obesity,q,"28,4",x,y,z',
        "+2016,-1,Ölm,Obesity, NA,1e1,na,y,z,surplus,fields",
        "2016,2016,Short,Obesity",
        ",,,,,,,,",
        HEADER,
        *(
            f"2016,2016,Aland,Obesity,q,{value},x,y,z"
            for value in ("1f", "Infinity", "1e999", "0x1p3", ".5", "NaN")
        ),
        '2017,2017,Aland,Obesity,"' + 'a long, ""quoted"" text ' * 3_000 + '",33,x,y,z',
    ]
    texts = [
        f"{HEADER}\n{valid_csv_body}\n",
        f"{HEADER}\n{valid_csv_body}\n",
        "\ufeff" + "\r\n".join([HEADER, *edge_case_lines]),
        "\n\r\n" + "\n".join([HEADER, *edge_case_lines, "", ""]),
        'Topic,"Race/Ethnicity",Income,Education,Data_Value,Question,Topic,LocationDesc,YearEnd,YearStart,,Big\n'
        "Obesity,r,i,e,29,q,second topic,Aland,2012,2011,,3000000000",
        HEADER,
        "yearstart,YearEnd,Topic \n1,2,3\n4",
        "",
        "\ufeff\n\n",
    ]
    return [
        (i, "upload.csv", MONTH_END + timedelta(microseconds=i % 2), text)
        for i, text in enumerate(texts, start=1)
    ]


def _make_area_features(rng: random.Random) -> list[tuple]:
    points = [[rng.gauss(20, 6) for _ in range(4)] for _ in range(140)]
    points += [[float(rng.randrange(3)) for _ in range(4)] for _ in range(60)] + [
        [13.0, 30.0, 25.0, 40.0]
    ] * 100
    points += [
        [edge_value, 1.0, 2.0, 3.0] for edge_value in (None, nan, inf, 1e6, -1e6)
    ]
    rng.shuffle(points)
    rates = [22.5, 29.9, 30.0, 33.0, 35.0, 41.0, None, nan, inf]
    return [
        (3 * i - 50, "Aland", *point, rng.choice(rates))
        for i, point in enumerate(points)
    ]


def _make_scored_classes(rng: random.Random) -> list[tuple]:
    cases = [
        (1, rng.choice([0, 0, 1, 2, None]), rng.choice([0, 1, 1, 10, None]))
        for _ in range(200)
    ]
    cases += [
        (2, 1, 1),
        (3, None, None),
        (4, 0, None),
        (4, 1, None),
        (5, None, 2),
        (6, -1, 0),
    ]
    return [
        (i, run_id, MONTH_END + timedelta(microseconds=i % 3), *classes)
        for i, (run_id, *classes) in enumerate(cases)
    ]


def _make_scored_rates(rng: random.Random) -> list[tuple]:
    levels = ["a", "b", "B", "é", "z", "", " ", None]
    cases = [
        (
            1,
            rng.choice(levels),
            rng.choice([rng.gauss(30, 5)] * 9 + [nan]),
            rng.gauss(30, 2),
        )
        for _ in range(100)
    ]
    cases += [(2, "a", 30.1, predicted) for predicted in (29.0, 31.0, 30.1)]
    cases += [(3, "a", 1.0, 2.0), (4, "a", None, 2.0), (4, "a", 2.0, inf)]
    return [(i, *case) for i, case in enumerate(cases)]


def _make_scored_clusters(rng: random.Random) -> list[tuple]:
    points = [
        (
            1,
            rng.gauss(30 + i % 3, 2),
            float(i % 3),
            float(rng.randrange(40)),
            [0, 4, 9][i % 3],
        )
        for i in range(700)
    ]
    points += [
        (1, 80.0, 1.0, 1.0, 11),
        (1, nan, 1.0, 1.0, 0),
        (1, 30.0, 1.0, None, 0),
        (1, 30.0, 1.0, 1.0, None),
    ]
    points += [(2, 30.1, 1.0, 2.0, i % 2) for i in range(13)] + [(2, 47.3, 1.0, 2.0, 2)]
    points += [(3, float(i), 1.0, 2.0, 5) for i in range(4)] + [
        (4, 1.0, 1.0, 1.0, 0),
        (5, None, None, None, None),
    ]
    return [(i, *point) for i, point in enumerate(points)]


def make_edge_case_rows() -> dict[str, list]:
    rng = random.Random(11)
    survey_rows = _make_survey_rows(rng)
    return {
        "survey_rows": survey_rows,
        "survey_feed": _make_survey_feed(rng, survey_rows),
        "survey_files": _make_survey_files(),
        "area_features": _make_area_features(rng),
        "scored_classes": _make_scored_classes(rng),
        "scored_rates": _make_scored_rates(rng),
        "scored_clusters": _make_scored_clusters(rng),
    }


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(folder, **make_edge_case_rows())
