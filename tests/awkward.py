"""Seeded generators for edge-case input tables. All data, including corrupt records, is synthetic.

Values are sampled from small pools to force key collisions, matching nulls and timestamp ties.
"""

import random
from datetime import date, datetime
from pathlib import Path

from climatally.sources.schemas import EXPORTED_FIELDS, SCHEMAS
from tests.building import write_table

YEARS = [None, 1900, 2013, 2014, 2015, 2016, 2018, 2021, 2022, 2023, 2025, 2027]
FLOWS = ["ODA"] * 8 + ["OOF"] * 4 + [None, "oda", "ODA ", "Export credits"]
AGREEMENT_TYPES = ["Standard"] * 8 + ["Lån", "Rammeavtale", "rammeavtale", "", None]
ASSISTANCE = [
    *["Bilateral", "Core contributions to multilat"] * 3,
    *["Earmarked to multilaterals", "Triangular co-operation", "Administration", None],
]
AGENCIES = ["Fund"] * 4 + ["FUND", "Embassies", "", None]
PARTNERS = [
    *["Fund"] * 3,
    *[
        None,
        "",
        "NA",
        "Bank",
        "bank",
        " Bank ",
        "Été",
        "été",
        'A "B", C; D',
        "協会" * 200,
    ],
]
NUMBERS = [
    None,
    "",
    "CAP-22/00000099",
    "CAP-1",
    "cap-1",
    "ø",
    "Z",
    "～",
    "😀",
    "A-1",
    "A-2",
    "A-3",
]
COUNTRIES = [
    None,
    "",
    "Rémar",
    "rémar",
    "a/b=c%",
    "Far" * 120,
    "Unlisted",
    "North",
    "South",
]
RECIPIENTS = [
    ("", "Isles", "Low", True),
    ("Rémar", "Isles", None, False),
    ("a/b=c%", None, "Middle", True),
    ("North", "Delta", "Low", None),
]
MARKERS = [0, 0, 1, 1, 2, 2, None, 9, -1]
HEADINGS = [
    *[
        "Year",
        "year",
        "Year_2",
        "year 2 2",
        "",
        " ",
        "2nd",
        "% of #",
        "Ærlig Ø",
        "deskNote",
    ],
    *['Desk\'s "note"', "éÉ", "éE", "a,b;c", "Фонд", "ǿ", "İß"],
]
INVALID_NUMBERS = [
    *["1e3", "+1", "NaN", "1.", ".5", "1,5", "1.5", "- 1", "١", "\t1", "na", "1d", "-"],
    *[
        "2147483648",
        "9223372036854775808",
        "9" * 400,
        "0" * 400 + "7",
        "-0",
        " NA ",
        "",
    ],
]


def write_edge_case_tables(data_dir: Path, size: int, seed: int) -> str:
    """Write all input tables, with about `size` ledger rows, and return the directory path."""
    rng = random.Random(seed)
    entries = [
        _random_entry(rng, _random_sparse_id(rng, index)) for index in range(size)
    ]
    lookup_scale = min(size, 1)
    tables = {
        "aid_ledger": _with_duplicates(rng, entries),
        "report_ledger": _with_duplicates(rng, _random_previous_extract(rng, entries)),
        "ledger_corrections": _with_duplicates(
            rng, [_random_correction(rng, index, entries) for index in range(size // 5)]
        ),
        "ledger_export_lines": [
            _random_export_line(rng, index) for index in range(size)
        ],
        "agreements": _random_agreements(rng, size // 10),
        "climate_fund_agreements": [
            _random_agreement_list_row(rng) for _ in range(7 * lookup_scale)
        ],
        "capital_agreements": [
            _random_agreement_list_row(rng) for _ in range(12 * lookup_scale)
        ],
        "imputed_shares": [
            {"agreement_partner": partner, "year": year, "share": _random_share(rng)}
            for partner in rng.sample(PARTNERS[2:], 8 * lookup_scale)
            for year in rng.sample(YEARS, 7)
        ],
        "share_releases": _with_duplicates(
            rng, [_random_release(rng, i) for i in range(size // 4)]
        ),
        "recipients": [
            dict(zip(SCHEMAS["recipients"].names, row))
            for row in RECIPIENTS * lookup_scale
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def _random_sparse_id(rng: random.Random, index: int) -> int:
    return index + rng.choice([0, 0, -(2**62), 2**20, 2**40, 2**62])


def _random_amount(rng: random.Random) -> float | None:
    """Return a multiple of 1/8 or None. Eighths sum exactly in any order and hit rounding ties."""
    if rng.random() < 0.004:
        return None
    return rng.choice([0, 1, 1, 1, 1, -1]) * rng.randrange(1, 4000) / 8


def _random_share(rng: random.Random) -> float | None:
    return rng.choice([None, 0.0, 1.0, 35.0, -0.1, *(rng.random() for _ in range(4))])


def _random_entry(rng: random.Random, entry_id: int) -> dict:
    year = rng.choice(YEARS)
    net = _random_amount(rng)
    gross = _random_amount(rng)
    booked_year = (year or 2020) + rng.randrange(4)
    return {
        "entry_id": entry_id,
        "year": year,
        "type_of_flow": rng.choice(FLOWS),
        "type_of_agreement": rng.choice(AGREEMENT_TYPES),
        "type_of_assistance": rng.choice(ASSISTANCE),
        "extending_agency": rng.choice(AGENCIES),
        "agreement_partner": rng.choice(PARTNERS),
        "agreement_number": rng.choice(NUMBERS),
        "recipient_country": rng.choice(COUNTRIES),
        "sector": rng.choice([None, "", "Energy"]),
        "adaptation_marker": rng.choice(MARKERS),
        "mitigation_marker": rng.choice(MARKERS),
        "disbursed_nok": rng.choice(
            [_random_amount(rng), net and net * 1e6, net and net * 1e6 + 1]
        ),
        "disbursed_mill_nok": net,
        "amounts_extended_1000_nok": gross and gross * 1000,
        "booked_at": rng.choice(
            [
                None,
                datetime(booked_year, rng.choice([1, 4, 7]), 1),
                datetime(booked_year, rng.choice([3, 12]), 31, 23, 59, 59, 999999),
            ]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_previous_extract(rng: random.Random, entries: list[dict]) -> list[dict]:
    extract = []
    for row in rng.sample(entries, len(entries) * 9 // 10):
        replacement = _random_entry(rng, row["entry_id"] + 2**30)
        changed_cols = rng.sample(list(replacement), rng.choice([0, 0, 1, 5]))
        extract.append(row | {name: replacement[name] for name in changed_cols})
    return extract


def _random_correction(
    rng: random.Random, correction_id: int, entries: list[dict]
) -> dict:
    existing_id = rng.choice(entries[: len(entries) // 20 + 1])["entry_id"]
    return _random_entry(rng, existing_id + rng.choice([0, 0, 2**31])) | {
        "correction_id": correction_id,
        "change_type": rng.choice(["upsert", "upsert", "delete", "UPSERT", None]),
        "issued_at": datetime(2024, 1, rng.randint(1, 3)),
    }


def _random_export_line(rng: random.Random, line_id: int) -> dict:
    """Generate an export line. A file may get several headers or none, and mixed separators."""
    declared_separator = rng.choice([",", ",", ";", ";", "|"])
    separator = ";" if declared_separator == ";" else ","
    is_header = rng.random() < 0.05
    if is_header:
        fields = rng.choices(HEADINGS, k=rng.choice([1, 17]))
    else:
        fields = _random_record_fields(rng, line_id, "," if separator == ";" else ".")
    line = separator.join(_quote_field(rng, field, separator) for field in fields)
    if rng.random() < (0.4 if is_header else 0.15):
        offset = rng.randrange(len(line) + 1)
        corrupt_lines = [
            line[:offset],
            f'{line[:offset]}"{line[offset:]}',
            line + separator,
            "\ufeff" + line,
        ]
        line = rng.choice([*corrupt_lines, f" {line} ", "", "  ", "Entry id,Year"])
    return {
        "line_id": line_id,
        "file_name": rng.choice(["a.csv", "_b ø.csv", "", "c/d.csv"]),
        "line_no": 1 if is_header else rng.choice([0, line_id + 2]),
        "field_separator": declared_separator,
        "line_text": line,
    }


def _random_record_fields(
    rng: random.Random, entry_id: int, decimal_mark: str
) -> list[str]:
    row = _random_entry(rng, _random_sparse_id(rng, entry_id))
    fields = []
    for value in (row[name] for name in EXPORTED_FIELDS):
        if rng.random() < 0.02:
            fields.append(rng.choice(INVALID_NUMBERS))
        elif value is None:
            fields.append(rng.choice(["", "NA"]))
        elif isinstance(value, float):
            fields.append(f"{value:.3f}".replace(".", decimal_mark))
        else:
            fields.append(str(value))
    return [*fields, "NA", rng.choice(["", "", 'long, "remark"; ' * 500])]


def _quote_field(rng: random.Random, field: str, separator: str) -> str:
    if separator in field or '"' in field or rng.random() < 0.02:
        return '"' + field.replace('"', '""') + '"'
    return field


def _random_agreements(rng: random.Random, size: int) -> list[dict]:
    numbers = (NUMBERS[1:-1] if size else []) + [f"R-{index}" for index in range(size)]
    return [
        {
            "agreement_number": number,
            "parent_agreement": rng.choice(
                [None, "unknown", *numbers[max(i - 6, 0) : i + 14]]
            ),
            "type_of_agreement": rng.choice(
                ["Rammeavtale", "Rammeavtale", "Standard", None]
            ),
            "signed_on": rng.choice([None, date(2021, 12, 31), date(2022, 1, 1)]),
            "title": rng.choice([None, "", "Solar parks", "SOLAR PARKS"]),
            "description": rng.choice([None, "Flood\nbarriers", "Schools. " * 3000]),
            "adaptation_marker": rng.choice(MARKERS),
            "mitigation_marker": rng.choice(MARKERS),
        }
        for i, number in enumerate(numbers)
    ]


def _random_agreement_list_row(rng: random.Random) -> dict:
    return {
        "agreement_number": rng.choice(
            [*NUMBERS, None, " A-1\t", "  ", "NA", '#1;"2,\\']
        ),
        "remark": rng.choice([None, "moved; see\nA-2", 'a "remark"\r\n', "\r"]),
    }


def _random_release(rng: random.Random, release_id: int) -> dict:
    return {
        "release_id": release_id,
        "agreement_partner": rng.choice(PARTNERS),
        "year": rng.choice([None, 2013, 2022, 2023]),
        "share": _random_share(rng),
        "status": rng.choice(["official", "provisional", "provisional", "draft", None]),
        "published_at": datetime(2024, 1, rng.randint(1, 2)),
    }
