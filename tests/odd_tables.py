"""Edge-case data for all input tables: nulls, duplicates, ties, malformed values, missing years and hot keys.

All data, including the corrupted responses, is synthetic.
"""

import json
from pathlib import Path
from random import Random

from claimloom.schema import (
    AMOUNT_FIELDS,
    CLAIMS,
    COST,
    COUNT_FIELDS,
    DRUG,
    MEASURES,
    STATE,
    SUPPRESSED,
    YEAR,
)
from claimloom.sources.tables import TABLE_SCHEMAS, table_path
from tests.rows import (
    Record,
    append_parquet_file,
    make_page,
    make_raw_record,
    make_revision,
    run,
    make_staged_record,
)

_IDS = [
    None,
    "",
    "12345",
    " 0000000001",
    "0000000001\n",
    *(f"{i:010d}" for i in range(25)),
]
_STATES = [None, "", "MD", "MD", "MD", "md", "MD ", "TX", "../a=b"]
_SPECIALTIES = [
    None,
    "",
    "Internal Medicine",
    "Internal Medicine",
    "internal medicine",
    "Endocrinology",
    "～",
    "😀",
]
_SURNAMES = [
    None,
    "",
    "Null",
    "NA",
    "\\N",
    " Ames\t",
    "ames",
    "Straße",
    'O"Neil, Jr.\\',
    "two\r\nlines",
    "x" * 2500,
]
_DRUGS = [
    None,
    "",
    " ",
    "semaglutide",
    "\u00a0Semaglutide",
    "Oxycodone Hcl",
    "A,b.C",
    "Éa",
    "😀",
    "～",
    "Zed",
]
_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "*",
    "NaN",
    "inf",
    "1e25",
    "1,020",
    "12d",
    "12.5",
    "12.345",
    "-3",
    "0",
    "7",
]
_TWELVE_VARIANTS = ["12", " 12 ", "+012", "12.", "12.0", ".12E2"]
_INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    '{"error": "busy"}',
    '[{"prscrbr_npi": "1"}, {"pr',
    "[1]",
    "[{}, null]",
    "[]x",
]


def write_tables(data_dir: Path, tables: dict[str, list[Record]]) -> Path:
    """Write each table as three Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for file_index in range(3):
            append_parquet_file(
                Path(table_path(str(data_dir), name)),
                tables.get(name, [])[file_index::3],
                schema,
            )
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    raw_records = [_random_raw_record(rng) for _ in range(400)]
    near_duplicates = [
        record | {CLAIMS: f"{record[CLAIMS]} "} for record in raw_records[:40]
    ]
    source_records = _add_duplicates(rng, raw_records + near_duplicates)
    staged_records = _add_duplicates(
        rng, [_random_staged_record(rng) for _ in range(900)]
    )
    runs = [
        run(
            run_id,
            page_size,
            *rng.choice(_filters()[:1] * 4 + _filters()[:-1]),
            year=rng.choice([2021, 2022]),
        )
        for run_id, page_size in enumerate([0, -2, 1, 5000, *[2, 3, 5] * 8])
    ]
    return {
        "source_records": source_records,
        "staged_records": staged_records,
        "loaded_slice": _make_faulty_load(staged_records),
        "record_revisions": _add_duplicates(
            rng, [_random_revision(rng, i) for i in range(300)]
        ),
        "extract_runs": runs[:-1],
        "api_pages": _add_duplicates(
            rng, _random_pages(rng, runs[:-2] + runs[-1:], source_records)
        ),
        "candidate_slices": [
            {"slice_id": i - 1, "filter_field": field, "filter_value": value}
            for i, (field, value) in enumerate(_filters()[:1] + _filters())
        ],
    }


def _filters() -> list[tuple[str, str | None]]:
    return [
        (DRUG, "Semaglutide"),
        (DRUG, "A,b.C"),
        (DRUG, "Nothing"),
        (DRUG.upper(), "Semaglutide"),
        (STATE, ""),
        (STATE, "../a=b"),
        ("tot_clms", "12.0"),
        (YEAR, "2021"),
        (STATE, None),
    ]


def _add_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    """Duplicate a sample of rows, and add skew by repeating one row to nearly a third of the table."""
    with_duplicates = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_dimension_values(rng: Random) -> Record:
    drug = rng.choice(_DRUGS + ["Semaglutide"] * 6)
    return {
        "npi": rng.choice(_IDS + _IDS[-1:] * 12),
        "last": rng.choice(_SURNAMES),
        "first": rng.choice([None, "", "Al", "Bo", "Cy"]),
        "city": rng.choice([None, "", *(f"Town {i}" for i in range(30))]),
        "state": rng.choice(_STATES),
        "specialty": rng.choice(_SPECIALTIES),
        "drug": drug,
        "brand": rng.choice([drug, drug, "Alpha", "Alpha", "beta ", None, ""]),
        "ge65_sprsn_flag": rng.choice([None, "", "*", "#"]),
    }


def _random_raw_record(rng: Random) -> Record:
    measures = {
        name: rng.choice(_NUMERIC_STRINGS + _TWELVE_VARIANTS * 3 + ["40"] * 10)
        for name in MEASURES
    }
    return make_raw_record(
        **_random_dimension_values(rng), **measures, year=rng.choice([2021, 2022])
    )


def _random_staged_record(rng: Random) -> Record:
    dimensions = _random_dimension_values(rng)
    normalized_names = {
        name: dimensions[name] and dimensions[name].strip().upper()
        for name in ("drug", "brand")
    }
    counts = {
        name: rng.choice([None, -5, 0, 3, 11, 12, 12, 20, 30, 30, 60, 90])
        for name in COUNT_FIELDS
    }
    amounts = {
        name: rng.choice(
            [
                None,
                -7.5,
                0,
                0.3,
                30,
                90,
                270,
                rng.lognormvariate(4, 2),
                rng.uniform(80, 81),
            ]
        )
        for name in AMOUNT_FIELDS
    }
    record = make_staged_record(
        **dimensions | normalized_names,
        **counts,
        **amounts,
        year=rng.choice([2016, 2018, 2019, 2020, 2021]),
    )
    return (
        record | {SUPPRESSED: not record[SUPPRESSED]} if rng.random() < 0.05 else record
    )


def _make_faulty_load(staged_records: list[Record]) -> list[Record]:
    expected = [
        record
        for record in staged_records
        if record[DRUG] == "SEMAGLUTIDE" and record[STATE] != "TX"
    ]
    unmatched = [
        expected[0] | {YEAR: 1999},
        expected[1] | {STATE: "NEW"},
        expected[2] | {"prscrbr_city": "Elsewhere"},
    ]
    return expected[3:] + expected[5:7] + unmatched


def _random_revision(rng: Random, revision_id: int) -> Record:
    values = _random_raw_record(rng) | {
        YEAR: rng.choice([2020, 2021, 2030]),
        COST: rng.choice(["", "9", "900"]),
    }
    delay_hours = rng.choice([0, 1, 1 + 1e-7, 120])
    return make_revision(
        revision_id,
        rng.choice([0, 23.999, 24, 300]),
        rng.random() < 0.3,
        delay_hours,
        **values,
    )


def _random_pages(
    rng: Random, runs: list[Record], source_records: list[Record]
) -> list[Record]:
    responses = []
    for extract_run in runs:
        page_size = max(extract_run["page_size"], 1)
        matching = [
            {
                key: value
                for key, value in record.items()
                if value is not None or rng.random() < 0.5
            }
            for record in source_records
            if record[YEAR] == extract_run[YEAR]
            and record.get(extract_run["filter_field"]) == extract_run["filter_value"]
        ][: rng.randrange(14)]
        for offset in range(0, len(matching) + 1, page_size):
            body = matching[offset : offset + page_size]
            scenarios = [
                [],
                [(offset, None, None), (offset, body, 200)],
                [(offset, body, 200), (offset, "[]", 500)],
                [(offset, body, 200), (offset, body[:-1], 200)],
                [
                    (offset, body, 200),
                    (offset + 1, body, 200),
                    (offset - 40 * page_size, body, 200),
                ],
                [(offset, matching[:1] + body, 200)],
                [
                    (
                        offset,
                        [
                            record | {"Tot_Clms": None, "new_sprsn_flag": "*"}
                            for record in body
                        ],
                        200,
                    )
                ],
                [
                    (
                        offset,
                        json.dumps(
                            [{"tot_clms": 12, "prscrbr_city": True}, {}], indent=1
                        ),
                        200,
                    )
                ],
                *[
                    [
                        (offset, body, 200),
                        (offset, rng.choice(_INVALID_RESPONSE_BODIES), 200),
                    ]
                ]
                * 12,
            ]
            responses += [
                (extract_run["run_id"], *response) for response in rng.choice(scenarios)
            ]
    return [
        make_page(page_id, *response, hour=rng.uniform(0, 5))
        for page_id, response in enumerate(responses)
    ]
