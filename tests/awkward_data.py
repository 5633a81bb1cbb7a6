"""Generate small random tables full of edge cases: ties, nulls, duplicates, orphaned foreign keys and malformed files.

All names and file contents are synthetic, and the malformed files are intentional.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from joulebook.model import (
    EDUCATION_FEED,
    ENERGY_FEED,
    SCHEMAS,
    SOURCE_ID_COLUMNS,
    Feed,
)

COUNTRY_NAMES = [
    "Aland",
    "aland",
    "Aland ",
    "",
    "Borea, Rep.",
    'Cor "Free" State',
    "S\N{LATIN SMALL LETTER A WITH TILDE}o Dune",
    "Sa\N{COMBINING TILDE}o Dune",
    "E|land",
    "\N{GOTHIC LETTER AHSA}fland",
    "\N{FULLWIDTH LATIN CAPITAL LETTER G}aland",
    "Back\\slash",
]
EDGE_CASE_CELLS = [
    *("", "NA", "#N/A N/A", " NA", " ", '""', '"NA"'),
    *(
        " 1.5E+02",
        "+.5",
        "5.",
        ".",
        "-0",
        "007",
        '"3"4',
        '"7,5"',
        "1e15",
        "9.9e14",
        "1e999",
        "1e-999",
    ),
    *(
        "Infinity",
        "1d",
        "0x10",
        "1_000",
        "\t5",
        "5\r",
        "2010.5",
        "2147483648",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ),
    *('a"b', '"open', '"say ""hi"""'),
]
_AGE_BANDS = [
    (15, 999),
    (15, 999),
    (15, 24),
    (25, 34),
    (35, 44),
    (25, 999),
    (20, 29),
    (15, 34),
    (None, 24),
    (15, None),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "energy_feed": _add_duplicates(
            rng, [_random_energy_row(rng) for _ in range(500)]
        ),
        "education_feed": _add_duplicates(
            rng, [_random_education_row(rng) for _ in range(1500)]
        ),
        "csv_files": _generate_inbox_rows(rng),
        **_generate_warehouse_tables(rng),
        "bulk_csv": _generate_file_chunks(rng),
    }


def csv_text(rng: Random, feed: Feed, corruption_rate: float) -> str:
    """Generate CSV text for the feed, injecting an edge case into each data line with probability `corruption_rate`."""
    optional_columns = [
        name for name in feed.columns if name not in feed.required_columns
    ]
    header = [
        *feed.required_columns,
        *rng.sample(optional_columns, min(len(optional_columns), 9)),
    ]
    header += rng.sample(
        ["note", "year", "", "Country", "pop", "coal_production"], rng.randrange(3)
    )
    rng.shuffle(header)
    if rng.random() < corruption_rate / 2:
        header.remove("country")
    lines = [",".join(rng.choice([name, f'"{name}"']) for name in header)]
    for _ in range(rng.randrange(8)):
        cells = [
            _random_valid_cell(rng, feed.columns.get(name, "string")) for name in header
        ]
        if rng.random() < corruption_rate:
            cells[rng.randrange(len(cells))] = rng.choice(EDGE_CASE_CELLS)
            cells = rng.choice([cells, cells, cells, cells[:-2], [*cells, ""]])
        lines += [",".join(cells), *rng.choice([[], [], [], [""], ["  "]])]
    prefix = rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n \r\n"])
    return (
        prefix + rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r\n"])
    )


def _random_valid_cell(rng: Random, dtype: str) -> str:
    if dtype == "string":
        return '"' + (rng.choice(COUNTRY_NAMES) or "Hland").replace('"', '""') + '"'
    return (
        str(rng.choice([15, 2000, 2010]))
        if dtype == "int"
        else rng.choice(["12.9", "0", "-1.5", " 3e2 "])
    )


def _random_choice_or_null(rng: Random, choices: Sequence, null_rate: float = 0.1):
    return None if rng.random() < null_rate else rng.choice(choices)


def _random_double_columns(rng: Random, table: str, null_rate: float) -> dict:
    amounts = [
        0.0,
        0.0,
        -0.0,
        0.1,
        0.2,
        0.3,
        1.0,
        1.0,
        2.5,
        4.0,
        7.25,
        9.0,
        12.9,
        50.0,
        -2.5,
        3000.0,
    ]
    return {
        name: _random_choice_or_null(rng, amounts, null_rate)
        for name, dtype in SCHEMAS[table].items()
        if dtype == "double"
    }


def _random_delivery_metadata(rng: Random) -> dict:
    timestamps = [
        datetime(2023, 1, 1) + timedelta(hours=hours)
        for hours in (0, 1, 2, 24, 25, 3000, 9000, 17000)
    ]
    return {
        "area": _random_choice_or_null(rng, ["North", ""], 0.6),
        "country_code": _random_choice_or_null(rng, ["", *"ABCDEFGH"], 0.994),
        "released_at": _random_choice_or_null(rng, timestamps),
        "received_at": rng.choice(timestamps)
        + timedelta(microseconds=rng.randrange(2)),
    }


def _random_energy_row(rng: Random) -> dict:
    return {
        **_random_double_columns(rng, "energy_feed", rng.choice([0.1, 0.1, 0.5, 1.0])),
        **_random_delivery_metadata(rng),
        "country": _random_choice_or_null(rng, COUNTRY_NAMES[:-1]),
        "year": _random_choice_or_null(
            rng,
            [
                1970,
                1980,
                1990,
                1998,
                1999,
                2000,
                2000,
                2001,
                2002,
                2009,
                2010,
                2011,
                2015,
            ],
        ),
        "population": _random_choice_or_null(
            rng, [0, -5, 1000, 2_000_000, 5_000_000_000]
        ),
    }


def _random_education_row(rng: Random) -> dict:
    age_from, age_to = rng.choice(_AGE_BANDS)
    return {
        **_random_double_columns(rng, "education_feed", rng.choice([0.0, 0.0, 0.3])),
        **_random_delivery_metadata(rng),
        "country": _random_choice_or_null(rng, COUNTRY_NAMES[1:]),
        "year": _random_choice_or_null(rng, [1980, 1990, 2000, 2000, 2010, 2010]),
        "sex": _random_choice_or_null(rng, ["F", "F", "M", "M", "MF", "f"]),
        "agefrom": age_from,
        "ageto": age_to,
        "world_region": _random_choice_or_null(rng, ["East", "West"], 0.3),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_inbox_rows(rng: Random) -> list[dict]:
    files = [
        (feed.name, csv_text(rng, feed, corruption_rate))
        for feed in (ENERGY_FEED, EDUCATION_FEED)
        for corruption_rate in [0, 0.5] * 12
    ]
    files += [
        *rng.choices(files, k=8),
        ("energy", None),
        ("education", ""),
        ("Energy", "country,year\nAland,2000"),
    ]
    return [
        {
            "file_id": 3 * index - 5,
            "feed": feed,
            "file_name": f"{feed}.csv",
            "received_at": _random_delivery_metadata(rng)["received_at"],
            "csv_text": text,
        }
        for index, (feed, text) in enumerate(files)
    ]


def _generate_file_chunks(rng: Random) -> list[dict]:
    """Split files into chunks regardless of line boundaries and shuffle them. Both feeds use the same `bulk_id`s."""
    rows = []
    for feed in (ENERGY_FEED, EDUCATION_FEED):
        for bulk_id, corruption_rate in enumerate([0, 0, 0, 0.5]):
            text = csv_text(rng, feed, corruption_rate)
            chunks = (text[start : start + 37] for start in range(0, len(text), 37))
            rows += [
                {"bulk_id": bulk_id, "feed": feed.name, "piece": chunk}
                for chunk in chunks
            ]
    return rng.sample(
        [{"piece_id": index, **row} for index, row in enumerate(rows)], len(rows)
    )


def _generate_warehouse_tables(rng: Random) -> dict[str, list[dict]]:
    """Generate warehouse tables with negative ids and foreign keys beyond the parent table's maximum id."""

    def generate_rows(table: str, count: int, **choices: Sequence) -> list[dict]:
        id_column = next(iter(SCHEMAS[table]))
        return [
            {
                id_column: row_id,
                **_random_double_columns(rng, table, 0.2),
                **{k: rng.choice(v) for k, v in choices.items()},
            }
            for row_id in range(-2, count)
        ]

    link_ids = [None] * 20 + list(range(320))
    measure_ids = [None] * 10 + list(range(210))
    country_years = generate_rows(
        "country_year",
        100,
        year=[None, 1969, 1970, 1980, 2000, 2010, 2011],
        country_id=range(12),
        **dict.fromkeys(SOURCE_ID_COLUMNS, link_ids),
    )
    duplicates = [
        {**row, "country_year_id": 100 + n}
        for n, row in enumerate(rng.choices(country_years[:6], k=10))
    ]
    sparse_rows = [
        {"country_year_id": 200 + n, "country_id": 1, "coal_id": n or None}
        for n in (0, 315, 316)
    ]
    return {
        "country": [
            {"country_id": n, "country": name}
            for n, name in enumerate([None, None, *COUNTRY_NAMES[:8]])
        ],
        "cohort": generate_rows(
            "cohort",
            150,
            year=[1975, 1980, 2000, 2000, 2010, 2010],
            sex=["F", "M", None],
            age_band=["15_999", "15_24", None],
            population=[None, 0, 3_000_000_000],
            country_id=range(1, 14),
        ),
        "schooling": generate_rows("schooling", 200, cohort_id=range(160)),
        "attainment": generate_rows("attainment", 200, cohort_id=range(170)),
        "country_year": country_years + duplicates + sparse_rows,
        "source_link": generate_rows(
            "source_link", 300, energy_id=measure_ids, electricity_id=measure_ids
        ),
        "energy": generate_rows("energy", 200),
        "electricity": generate_rows("electricity", 200),
    }
