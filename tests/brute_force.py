"""Single-process Python reference implementations of the raw-file jobs, sharing no library code.

SQL cannot read workbooks, so these replace the ``.sql`` reference queries used for the other jobs.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

ROLES = ("date", "charges", "payments", "adjustments", "name")
HEADERS = {
    "a": (
        "Date Post",
        "Amount Charge",
        "Payments",
        "Amount Adjust",
        "Practitioner Name",
    ),
    "b": (
        "Transaction Date",
        "Charges",
        "Payments",
        "Adjustments",
        "Practitioner Name",
    ),
    "c": (
        "Month",
        "Billed Charge",
        "Payment",
        "Contractual Adjustment",
        "Practitioner Name",
    ),
    "d": ("Ledger Date by Month", "Charge", "Total Payment", "Adjustment"),
    "e": ("PostingDate", "Charges", "Amount1", "Amount", "PracticeName"),
}
NULL_VALUES = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}
_TIME_FORMATS = ("", " %H:%M:%S", "T%H:%M:%S", " %H:%M:%S.%f", "T%H:%M:%S.%f")
_DATE_FORMATS = [
    *(f"%Y-%m-%d{time}" for time in _TIME_FORMATS),
    *("%m/%d/%Y", "%m-%d-%Y", "%Y/%m/%d", "%d-%b-%Y", "%Y-%m", "%m-%Y"),
    *("%B-%Y", "%b-%Y", "%B %Y", "%b %Y", "%Y-%B", "%Y-%b"),
]


def parse_date_cell(cell: str | None, underscores: bool = False) -> date | None:
    text = (cell or "").strip().replace("_", "-" if underscores else "_")
    for date_format in _DATE_FORMATS:
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def amount_of(cell: str | None) -> Decimal | None:
    text = (cell or "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    in_range = abs(Decimal(text)) < Decimal("99999999999999.99995")
    return (
        Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None
    )


def _parse_workbook_grid(content: bytes) -> dict[tuple[int, int], str]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    is_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    grid = {}
    for cell in find_elements(
        relationships[sheet_rel_id].getAttribute("Target").removeprefix("/xl/"), "c"
    ):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        cell_ref = cell.getAttribute("r")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type == "inlineStr":
            value = get_text(cell, "t")
        elif cell_type == "b":
            value = ("FALSE", "TRUE")[int(value)]
        elif cell_type == "e":
            continue
        elif styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "14",
            "22",
            "164",
        ):
            value = str(epoch + timedelta(seconds=round(float(value) * 86400))).replace(
                " 00:00:00", ""
            )
        grid[int(cell_ref[1:]), ord(cell_ref[0]) - ord("@")] = value
    return grid


def _parse_delimited_grid(
    text: str, delimiter: str
) -> dict[tuple[int, int], str] | None:
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*+)"|(?!")([^{delimiter}\r\n]*))({delimiter}|\r?\n|\Z)'
    )
    grid, offset, row, column = {}, 0, 1, 1
    while match := field_pattern.match(text, offset):
        grid[row, column] = (
            match[2] if match[1] is None else match[1].replace('""', '"')
        )
        if (1, column) not in grid:
            return None
        if not match[3]:
            return grid
        offset, (row, column) = match.end(), (
            (row, column + 1) if match[3] == delimiter else (row + 1, 1)
        )
    return None


def _read(path: str, content: bytes) -> dict[tuple[int, int], str] | str:
    """Return a file's cells keyed by (row, column), or the rejection reason if it cannot be parsed."""
    if not content or path.endswith(".xls"):
        return "legacy_format" if content else "empty_file"
    try:
        if path.endswith(".xlsx"):
            return _parse_workbook_grid(content)
        delimiter = "," if path.endswith(".csv") else "\t"
        return (
            _parse_delimited_grid(content.decode("utf-8-sig"), delimiter)
            or "bad_record"
        )
    except (zipfile.BadZipFile, ExpatError, KeyError):
        return "damaged_workbook"
    except UnicodeDecodeError:
        return "not_utf8"


class ExportFile:
    def __init__(
        self, file_path: str, modified_at: datetime, file_bytes: bytes, is_export: bool
    ):
        self.path = file_path
        self.modified_at = modified_at
        self.system, self.practitioner = file_path.split("/")[:2]
        grid = _read(file_path, file_bytes)
        self.reason = grid if isinstance(grid, str) else None
        if not self.reason:
            headers = [
                text.strip().title()
                for (row, _), text in grid.items()
                if row == 1 and text.strip()
            ]
            has_duplicate_headers = is_export and len(set(headers)) < len(headers)
            self.reason = (
                "header_clash"
                if has_duplicate_headers
                else None if headers else "no_header"
            )
        cells = {} if self.reason else grid
        self.raw = {
            column: text for (row, column), text in sorted(cells.items()) if row == 1
        }
        self.headers = {
            column: text.strip().title()
            for column, text in self.raw.items()
            if text.strip()
        }
        self.rows: dict[int, dict[int, str]] = defaultdict(dict)
        for (row, column), text in cells.items():
            if row > 1 and text not in NULL_VALUES:
                self.rows[row][column] = text

    def place(self, header: str) -> int | None:
        return next(
            (column for column, name in self.headers.items() if name == header.title()),
            None,
        )

    def role(self, header: str) -> str | None:
        return {
            mapped.title(): role for role, mapped in zip(ROLES, HEADERS[self.system])
        }.get(header)


@dataclass
class ExportLine:
    file: ExportFile
    row_no: int
    date_cell: str | None
    day: date | None
    amounts: list[Decimal | None]
    name: str | None

    @property
    def month(self) -> str | None:
        return self.day and f"{self.day:%Y-%m}"

    @property
    def named_period(self) -> str | None:
        return (
            self.date_cell
            if self.file.system == "c"
            else self.day and f"{self.day:%B_%Y}"
        )


def _sum_amounts(lines: list[ExportLine]) -> list[Decimal]:
    return [sum((line.amounts[i] or 0 for line in lines), Decimal(0)) for i in range(3)]


def _concat_names(lines: list[ExportLine]) -> str | None:
    return (
        "".join(line.name or "" for line in lines if line.file.system in "bc") or None
    )


def _group_lines(
    lines: list[ExportLine], period_attr: str = "month"
) -> dict[tuple[str, str, str], list[ExportLine]]:
    groups = defaultdict(list)
    for line in lines:
        if (period := getattr(line, period_attr)) is not None:
            groups[line.file.system, line.file.practitioner, period].append(line)
    return groups


def _percent_difference(difference: Decimal | None, total: Decimal) -> float:
    if not difference:
        return 0.0
    return float(round(100 * abs(difference) / total, 10)) if total else float("inf")


class ReferenceJobs:
    """Compute the expected rows of each file-based job, in a method named after that job."""

    def __init__(self, folder: str):
        def read_table(name: str) -> list[dict]:
            rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            return sorted(rows, key=lambda row: row["file_path"])

        export_pattern = re.compile(r"[a-e]/[^/]*/(?!~\$)[^/]*\.(xlsx|xls|csv|tsv)")
        export_rows = [
            row
            for row in read_table("export_files")
            if export_pattern.fullmatch(row["file_path"])
        ]
        self._exports = [ExportFile(**row, is_export=True) for row in export_rows]
        self._readable = [file for file in self._exports if not file.reason]
        self._ledgers = [
            ExportFile(**row, is_export=False) for row in read_table("ledger_files")
        ]

    def _lines(
        self, systems: str = "abcde", a_by_month: bool = False
    ) -> list[ExportLine]:
        lines = []
        for file in (file for file in self._readable if file.system in systems):
            date_header, *other_headers = HEADERS[file.system]
            date_header = "Month" if a_by_month and file.system == "a" else date_header
            columns = [
                file.place(header) for header in (date_header, *other_headers)
            ] + [None]
            for row_no, row in sorted(file.rows.items()):
                cells = [row.get(column) for column in columns]
                day = parse_date_cell(
                    cells[0],
                    underscores=date_header not in ("Date Post", "PostingDate"),
                )
                lines.append(
                    ExportLine(
                        file,
                        row_no,
                        cells[0],
                        day,
                        [*map(amount_of, cells[1:4])],
                        cells[4],
                    )
                )
        return lines

    def _has(self, system: str, header: str) -> bool:
        return any(
            file.place(header) for file in self._readable if file.system == system
        )

    def _with_measures(self, systems: str) -> str:
        return "".join(
            s
            for s in systems
            if all(self._has(s, header) for header in HEADERS[s][1:4])
        )

    def _compared(self, groups: dict, ledger: str):
        entries = [row[3:] for row in self.read_ledger_workbooks() if row[2] == ledger]
        for key, lines in groups.items():
            totals, match_key = _sum_amounts(lines), f"{key[1]}_{key[2]}"
            for entry in [entry for entry in entries if entry[0] == match_key] or [
                [None] * 5
            ]:
                pairs = zip(totals, entry[1:])
                yield key, totals, match_key, entry, [
                    None if b is None else a - b for a, b in pairs
                ]

    def standardize_exports(self):
        groups = _group_lines(self._lines("abcd"), "named_period")
        return [
            (*key, *_sum_amounts(lines), _concat_names(lines))
            for key, lines in groups.items()
        ]

    def standardize_exports_detail(self):
        return [row for row in self.standardize_exports() if row[0] == "a"] + [
            (
                line.file.system,
                line.file.practitioner,
                line.named_period,
                *line.amounts,
                line.name,
            )
            for line in self._lines("bc")
        ]

    def reconcile_exports_exact(self):
        groups = _group_lines(self._lines(self._with_measures("abc")), "named_period")
        for key, totals, match_key, entry, diffs in self._compared(groups, "named"):
            status = "Match" if diffs == [0, 0, 0] else "Mismatch"
            if entry[0] is not None:
                yield key[0], match_key, *totals[:2], *entry[1:3], totals[2], entry[
                    3
                ], *diffs, status

    def _tolerance(self, systems: str):
        groups = _group_lines(self._lines(systems, a_by_month=True))
        for key, totals, match_key, entry, diffs in self._compared(groups, "iso"):
            percent_diffs = [*map(_percent_difference, diffs, totals)]
            status = "Match" if max(percent_diffs) <= 25 else "Mismatch"
            yield *key, *totals, match_key, *entry, *diffs, *percent_diffs, status, ""

    def reconcile_exports_tolerance(self):
        return self._tolerance(self._with_measures("abc"))

    def reconcile_added_system(self):
        return [
            (*row[1:6], *row[7:11], *row[12:15], row[18])
            for row in self._tolerance("e")
        ]

    def combined_summary(self):
        for key, lines in _group_lines(self._lines("abcd", a_by_month=True)).items():
            totals_or_nulls = _sum_amounts(lines), [None] * 3
            yield *key, *totals_or_nulls[key[0] == "d"], _concat_names(
                lines
            ), *totals_or_nulls[key[0] != "d"]

    def system_run_status(self):
        for system in "abcdef":
            exports = [file for file in self._exports if file.system == system]
            num_rejected, lines = sum(
                bool(file.reason) for file in exports
            ), self._lines(system)
            if num_rejected == len(exports):
                outcome = "no_data"
            elif not self._has(system, HEADERS[system][0]):
                outcome = "no_period"
            else:
                outcome = (
                    "ready"
                    if system != "d" and self._with_measures(system)
                    else "no_measures"
                )
            num_dated = sum(line.day is not None for line in lines)
            yield system, len(exports), num_rejected, len(lines), num_dated, len(
                _group_lines(lines)
            ), outcome

    def rerun_after_late_exports(self):
        for key, lines in _group_lines(self._lines()).items():
            initial_lines = [
                line for line in lines if line.file.modified_at < datetime(2025, 4, 1)
            ]
            change = (
                "added"
                if not initial_lines
                else (
                    "same"
                    if _sum_amounts(initial_lines) == _sum_amounts(lines)
                    else "restated"
                )
            )
            yield *key, *_sum_amounts(lines), *(
                _sum_amounts(initial_lines) if initial_lines else [None] * 3
            ), change

    def ingest_new_files(self):
        for line in self._lines():
            file = line.file
            run_no = 1 + sum(
                file.modified_at >= datetime(2025, month, 1) for month in (1, 7)
            )
            lineage = file.path, line.row_no, file.system, file.practitioner
            yield *lineage, line.day, *line.amounts, line.name, run_no

    def stream_export_files(self):
        for key, lines in _group_lines(self._lines()).items():
            yield *key, *_sum_amounts(lines), len(lines), len(
                {line.file.path for line in lines}
            )

    def _cells(self, *suffixes: str):
        for file in (file for file in self._readable if file.path.endswith(suffixes)):
            for row_no, row in file.rows.items():
                yield from (
                    (file.path, row_no, column, file.headers.get(column), row[column])
                    for column in row
                )

    def read_workbook_cells(self):
        return self._cells(".xlsx")

    def read_delimited_cells(self):
        return self._cells(".csv", ".tsv")

    def rejected_files(self):
        return [
            (f.path, f.system, f.practitioner, f.reason)
            for f in self._exports
            if f.reason
        ]

    def read_ledger_workbooks(self):
        ledger_headers = (
            "Matchkey",
            "Ledger_Charges",
            "Ledger_Payments",
            "Ledger_Adjustments",
            "Memo",
        )
        for file in self._ledgers:
            column_by_header = {header: column for column, header in file.raw.items()}
            for row_no, row in file.rows.items():
                match_key, *amounts, memo = (
                    row.get(column_by_header.get(header)) for header in ledger_headers
                )
                yield file.path, row_no, file.system, match_key, *map(
                    amount_of, amounts
                ), memo

    def header_audit(self):
        for file in self._readable:
            for column, header in file.headers.items():
                yield file.path, column, file.system, file.raw[
                    column
                ], header, file.role(header)

    def missing_column_audit(self):
        for file in self._readable:
            for role, header in zip(ROLES, HEADERS[file.system]):
                if not file.place(header):
                    yield file.path, role, file.system, file.practitioner, header, len(
                        file.rows
                    )

    def unmapped_columns(self):
        files_by_header = defaultdict(list)
        for file in self._readable:
            for header in (
                header for header in file.headers.values() if not file.role(header)
            ):
                files_by_header[file.system, header].append(file)
        for (system, header), files in files_by_header.items():
            cells = [
                row.get(f.place(header), "") for f in files for row in f.rows.values()
            ]
            num_nonblank = sum(bool(cell.strip()) for cell in cells)
            num_dates = sum(
                parse_date_cell(cell, underscores=True) is not None for cell in cells
            )
            amounts = [amount for amount in map(amount_of, cells) if amount is not None]
            num_practitioners = len({file.practitioner for file in files})
            yield system, header, len(
                files
            ), num_practitioners, num_nonblank, num_dates, len(amounts), sum(amounts)

    def header_drift(self):
        files = sorted(
            self._readable,
            key=lambda f: (f.system, f.practitioner, f.modified_at, f.path),
        )
        for previous, file in zip(files, files[1:]):
            old, new = list(previous.headers.values()), list(file.headers.values())
            if (previous.system, previous.practitioner) == (
                file.system,
                file.practitioner,
            ) and old != new:
                added, removed = (
                    "|".join(sorted({*a} - {*b})) for a, b in ((new, old), (old, new))
                )
                is_reordered = [h for h in old if h in new] != [
                    h for h in new if h in old
                ]
                yield file.path, file.system, file.practitioner, previous.path, added, removed, is_reordered

    def reject_bad_files(self):
        return [(file.path, len(file.rows), file.reason) for file in self._exports]

    def audit_headers(self):
        for file in self._readable:
            yield file.path, "|".join(
                file.raw.get(i + 1, "") for i in range(max(file.raw))
            )

    def normalize_headers(self):
        return [
            (*key, n)
            for key, n in Counter(row[3:5] for row in self.header_audit()).items()
        ]

    def audit_missing_columns(self):
        row_counts = defaultdict(list)
        for _, _, system, _, header, count in self.missing_column_audit():
            row_counts[system, header].append(count)
        return [(*key, len(counts), sum(counts)) for key, counts in row_counts.items()]

    def _scan(self, *suffixes: str):
        for line in self._lines():
            if line.file.path.endswith(suffixes):
                yield line.file.path, line.row_no, line.date_cell, line.day, *line.amounts, line.name

    def scan_xlsx(self):
        return self._scan(".xlsx")

    def scan_delimited(self):
        return self._scan(".csv", ".tsv")

    def union_files(self):
        for line in self._lines("a"):
            lineage = line.file.path, line.row_no
            yield *lineage, line.date_cell, *line.amounts, line.name, line.file.practitioner

    def scan_ledger(self):
        return [row[3:] for row in self.read_ledger_workbooks()]
