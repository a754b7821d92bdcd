"""Generate a small synthetic test dataset with a higher share of edge cases than real data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

from tests import brute_force
from tests.support import workbook, write_tables

_LONG_NAME = "Associates of " + "the greater valley and " * 12
NAMES = [
    *["Busy Clinic"] * 7,
    *(
        "007",
        "NA",
        "",
        " padded ",
        "A_B",
        '100% <&> "x"',
        "tab\tname",
        "Dr Ames",
        "DR  AMES",
    ),
    *(
        "Dr Amos",
        "Dr Amo",
        "Cl\xednica",
        "Cli\N{COMBINING ACUTE ACCENT}nica",
        "\U0001f3e5 Care",
        _LONG_NAME,
    ),
]
DATES = [
    *(
        "2025-01-15",
        "2025-1-5 7:05:00",
        "2025-02-28T23:59:59.5",
        "1/31/2025",
        "02-03-2025",
    ),
    *(
        "2024/12/31",
        "9-MAR-2025",
        "2025-04",
        "5-2025",
        "June-2025",
        "jul 2025",
        "2025-August",
    ),
    *(
        "2025_01",
        "Feb_2025",
        "\xa02025-03-09\t",
        "1900-01-01",
        "2099-12-31",
        "2024-11-03",
    ),
    *("2/30/2025", "31/12/2024", "1/5/25", "45672", "2025-01-15 24:00:00", "Sept 2025"),
    *("Total", " TOTAL\xa0", "", " ", None),
]
AMOUNTS = ["100", "100", "250.5", "-40", "0", "0.0001", "9000.25", "60000", None]
AMOUNT_TEXTS = [
    *AMOUNTS,
    " 12.5 ",
    "+7",
    "1.5E+2",
    "0.00005",
    "$1,200",
    "(45.00)",
    "NaN",
    "1e30",
    "",
    "\t",
]

# Just before the daylight saving time gap in the time zone that some tests use.
_START = datetime(2025, 3, 9, 1, 30)
_TIMESTAMPS = [
    *(_START + timedelta(minutes=minutes) for minutes in (0, 30, 61, 90)),
    *(
        datetime(2025, 2, 16),
        datetime(2025, 2, 15, 23, 59, 59),
        datetime(2024, 12, 31),
        datetime(2026, 1, 2),
    ),
]


def _lines(rng: random.Random, system: str) -> list[list]:
    rows, file_ids = [], count(1)
    amounts = AMOUNT_TEXTS if system in "bd" else AMOUNTS

    def generate_row() -> list:
        posting = [rng.choice([1, 2, 3, None]), rng.choice(["X1", None])]
        extra_cells = {"a": [rng.choice(DATES), *posting], "b": posting}.get(system, [])
        name = [] if system == "d" else [rng.choice(["Acme", " acme", "", None])]
        return [rng.choice(DATES), *rng.choices(amounts, k=3), *name, *extra_cells]

    def add_file(practitioner: str, content: list[list]) -> None:
        file_metadata = next(file_ids), rng.choice(_TIMESTAMPS)
        rows.extend(
            [file_metadata[0], row_no, practitioner, file_metadata[1], *cells]
            for row_no, cells in enumerate(content, 2)
        )

    for practitioner in NAMES:
        content = [generate_row() for _ in range(rng.randint(1, 24))]
        add_file(practitioner, content + content[:1])
        for _ in range(rng.choice([0, 0, 1, 3])):
            add_file(practitioner, content)
        if rng.random() < 0.5:
            add_file(
                rng.choice([practitioner, *NAMES[:2]]), content[1:] + [generate_row()]
            )
    if system == "a":
        overlap_rows = [["2025-01-15", i, 1, 1, None, None, 9, "X1"] for i in range(12)]
        for start in rng.sample(range(11), 11):
            add_file("Dr Ames", overlap_rows[start : start + 2])
        add_file(
            "Dr Late",
            [[month, 10, 5, 1] for month in ("2024-12", "2025-01", "2025-02")],
        )
    return rows


def _generate_ledger_entries(
    rng: random.Random, export_tables: dict[str, list[list]]
) -> list[list]:
    totals = defaultdict(lambda: [Decimal(0)] * 3)
    for _, _, practitioner, _, date_cell, *amounts in export_tables["export_a"]:
        if day := brute_force.parse_date_cell(date_cell):
            key = practitioner, day.replace(day=1)
            totals[key] = [
                total + Decimal(amount or 0)
                for total, amount in zip(totals[key], amounts)
            ]
    entries = [
        [None, 1, 1, 1],
        [None],
        ["TOTAL", 5],
        ["Nobody_2025-13", 1],
        ["_2025-01", 0, 0, 0],
    ]
    for (name, month), amounts in totals.items():
        if name == "Dr Late":
            entries.append(
                [f"{name}_{month:%Y-%m}", 7 if month.month == 1 else 13, None, 1]
            )
            continue
        typo = rng.choice(
            [name.upper(), name[1:], "x" + name[:-1], name + "yz", name + "abc"]
        )
        keys = [f"{name}_{month:%Y-%m}"] * 8 + [f"{typo}_{month:%Y-%m}"] * 3
        keys += [f"{name}_{month:%B_%Y}".lower(), f" {name}_{month:%Y-%m}\xa0"]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            shifted = amounts[0] + (100 if month.month % 2 else -100)
            at_tolerance = (amounts[0] * Decimal("1.25")).quantize(Decimal("0.0001"))
            charges = rng.choice(
                [amounts[0], amounts[0], shifted, shifted, at_tolerance, None, 0]
            )
            payments = rng.choice([amounts[1]] * 4 + [-amounts[1]])
            memo = rng.choice([None, "", "NA", "two\r\nlines _x0041_ \x01"])
            entries.append([rng.choice(keys), charges, payments, amounts[2], memo])
    entries += [["Busy Clinic_2025-01", i % 3, 1, 1] for i in range(len(entries) // 2)]
    return entries


def _generate_renames(rng: random.Random) -> list[list]:
    chain = ["Dr Ames", *(f"Ames {i}" for i in range(9)), "Busy Clinic"]
    pairs = [*zip(chain, chain[1:]), ("007", "Bond"), ("Bond", "007"), ("NA", "NA")]
    renames = [
        [old, new, _START + timedelta(days=day)] for day, (old, new) in enumerate(pairs)
    ]
    renames += [[f"Merged {i}", "Ames 3", _START] for i in range(10)]
    other_names = ["A_B", "Dr Amos", "Dr Amo", "P", "Q", ""]
    renames += [
        [*rng.choices(other_names, k=2), rng.choice(_TIMESTAMPS)] for _ in range(12)
    ]
    return [[rename_id, *rename] for rename_id, rename in enumerate(renames)]


def _generate_export_files(rng: random.Random) -> list[list]:
    files = {}
    for file_no in range(60):
        system = rng.choice("aabbcde")
        headers = [
            *brute_force.HEADERS[system],
            "net-balance",
            *(["Month"] * (system == "a")),
        ]
        value_pools = [
            DATES,
            *[AMOUNT_TEXTS] * 3,
            *[["Acme", "NA", ' a "b",\nc ']] * (system != "d"),
        ]
        columns = list(zip(headers, [*value_pools, AMOUNT_TEXTS, DATES]))
        if rng.random() < 0.4:
            columns = rng.sample(columns, len(columns) - rng.randint(0, 1))
        rows = [
            [
                rng.choice([header, header.upper(), f" {header}\xa0"])
                for header, _ in columns
            ]
        ]
        rows += [
            [rng.choice(pool) for _, pool in columns] for _ in range(rng.randint(0, 9))
        ]
        suffix = rng.choice(["xlsx", "csv", "tsv"])
        quoted = [
            ['"' + (cell or "").replace('"', '""') + '"' for cell in row]
            for row in rows
        ]
        text = "\r\n".join(
            ("," if suffix == "csv" else "\t").join(row) for row in quoted
        )
        path = f"{system}/{rng.choice(['Busy Clinic', 'Busy Clinic', '007', 'A+B 100%'])}/{file_no}"
        files[f"{path}.{suffix}"] = (
            workbook(*rows) if suffix == "xlsx" else text.encode("utf-8-sig")
        )
    valid_workbook = workbook(
        brute_force.HEADERS["b"], ["2025-01-05", 100, 80, 20, "Acme"]
    )
    duplicate_paths = [
        "b/007/copy 1.xlsx",
        "b/007/copy 2.xlsx",
        "b/NA/_copy.xlsx",
        "c/NA/copy.xlsx",
    ]
    skipped_paths = [
        "b/007/~$a.xlsx",
        "b/007/A.XLSX",
        "b/a.xlsx",
        "b/007/old/a.xlsx",
        "z/007/a.xlsx",
    ]
    files |= dict.fromkeys(duplicate_paths + skipped_paths, valid_workbook)
    # Deliberately malformed files.
    files |= {
        "b/007/cut.xlsx": valid_workbook[:200],
        "b/007/old.xls": valid_workbook,
        "b/007/none.csv": b"",
    }
    files |= {
        "b/007/long.csv": b"a,b\n1,2,3",
        "b/007/open.csv": b'a,b\n"1',
        "b/007/latin.csv": b"\xe9",
    }
    files |= {"b/007/blank.csv": b" ,\n1,2", "b/007/twice.csv": b"Charges,charges\n1,2"}
    modified_times = [*_TIMESTAMPS, datetime(2025, 5, 1)]
    return [
        [path, rng.choice(modified_times), content] for path, content in files.items()
    ]


def _generate_ledger_files(rng: random.Random) -> list[list]:
    header = [
        "Ledger_Payments",
        "matchkey ",
        "Matchkey",
        "Ledger_Charges",
        "Ledger_Adjustments",
        "Memo",
    ]
    files = []
    for ledger, period_format in (("iso", "%Y-%m"), ("named", "%B_%Y")):
        for num_columns in (5, 6):
            keys = [
                f"{name}_{datetime(2025, month, 1):{period_format}}"
                for name in ("Busy Clinic", "007")
                for month in rng.sample(range(1, 9), 5)
            ]
            rows = [
                [rng.choice(AMOUNT_TEXTS), "x", key, 100, -40, " memo"]
                for key in [*keys, None]
            ]
            content = workbook(*(row[:num_columns] for row in [header, *rows]))
            files.append([f"{ledger}/book {num_columns}.xlsx", _START, content])
    return files


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    export_tables = {f"export_{system}": _lines(rng, system) for system in "abcde"}
    entries = _generate_ledger_entries(rng, export_tables)
    keys = [entry[0] for entry in entries if entry[0] is not None]
    changes = [
        [change_id, rng.choice(keys), rng.random() < 0.25, *rng.choices(AMOUNTS, k=3)]
        + rng.choices(_TIMESTAMPS, k=2)
        for change_id in rng.sample(range(120), 120)
    ]
    notes = [
        [
            note_id,
            rng.choice(keys),
            rng.choice(_TIMESTAMPS),
            rng.choice(["timing", "sign", None]),
        ]
        + [rng.choice(["checked", " kept ", "", "\xa0", None])]
        for note_id in range(80)
    ]
    return write_tables(
        folder,
        parts=3,
        **export_tables,
        ledger_entries=entries,
        ledger_changes=changes + changes[:20],
        review_notes=notes,
        folder_renames=_generate_renames(rng),
        export_files=_generate_export_files(rng),
        ledger_files=_generate_ledger_files(rng),
    )
