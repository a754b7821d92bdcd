"""Tests for export file discovery and parsing. Input workbooks are built from literal XML, not by our writer."""

from __future__ import annotations

import random
import zipfile
from collections import defaultdict
from decimal import Decimal
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import amount_of, parse_date_cell
from tests.support import (
    assert_rows_equal,
    make_export_files_df,
    make_df,
    workbook,
    make_workbook_from_xml,
    write_file_tree,
)
from tieout.functions.amounts import MEASURES
from tieout.operators.file_audits import rejections
from tieout.operators.summarize import aggregate_by_period
from tieout.profiles import FILE_SYSTEMS
from tieout.sinks.tables import write_table
from tieout.sinks.workbooks import write_workbooks
from tieout.sources.export_tree import select_exports
from tieout.sources.folders import read_files, read_tree
from tieout.sources.sheets import (
    file_records,
    read_exports,
    read_sheets,
    explode_sheet_cells,
    sheets_to_lines,
)
from tieout.sources.workbooks import (
    LedgerError,
    ledger_files,
    read_ledger,
    read_workbooks,
)
from tieout.storage import Folder
from tieout.xlsx import read_first_sheet

LEDGER_HEADER = ["Matchkey", "Ledger_Charges", "Ledger_Payments", "Ledger_Adjustments"]
HEADER_ROW = '<row r="1"><c r="A1" t="inlineStr"><is><t>when</t></is></c></row>'


def cells(spark, name: str, content: bytes) -> list[tuple]:
    cells_df = explode_sheet_cells(
        read_sheets(make_export_files_df(spark, {name: content})), keep=[]
    )
    return sorted(map(tuple, cells_df.collect()))


def test_reads_all_workbook_cell_types_as_text(spark):
    strings = "<si><t> a </t></si><si><r><t>in </t></r><r><t>runs</t></r><rPh><t>guide</t></rPh></si>"
    rows = f"""{HEADER_ROW}
        <row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c><c t="b"><v>1</v></c></row>
        <row><c r="A4" s="3"><v>1.50</v></c><c r="B4"><f>1+1</f><v>2</v></c>
             <c r="AA4" t="str"><f>T(1)</f><v>cached</v></c></row>
        <row r="5"><c r="A5" t="e"><v>#DIV/0!</v></c><c r="B5" t="inlineStr"><is><t>NA</t></is></c></row>
        <row r="6"><c r="A6" t="d"><v>2025-01-05T00:00:00Z</v></c><c r="B6" s="1"/></row>"""
    assert cells(spark, "x.xlsx", make_workbook_from_xml(rows, strings)) == [
        (3, 1, "When", " a "),
        (3, 3, None, "in runs"),
        (3, 4, None, "TRUE"),
        (4, 1, "When", "1.50"),
        (4, 2, None, "2"),
        (4, 27, None, "cached"),
        (6, 1, "When", "2025-01-05"),
    ]


@pytest.mark.parametrize(
    ("date1904", "dates"),
    [
        (
            False,
            {
                45662: "2025-01-05",
                45662.4375: "2025-01-05 10:30:00",
                45662.999999: "2025-01-06",
            },
        ),
        (
            False,
            {
                1: "1900-01-01",
                59: "1900-02-28",
                61: "1900-03-01",
                10**12: "1000000000000",
            },
        ),
        (True, {44200: "2025-01-05", 0: "1904-01-01"}),
    ],
)
def test_date_cells_use_workbook_epoch(spark, date1904, dates):
    rows = "".join(
        f'<row><c s="{1 + i % 2}"><v>{v}</v></c></row>' for i, v in enumerate(dates)
    )
    actual = cells(
        spark, "x.xlsx", make_workbook_from_xml(HEADER_ROW + rows, date1904=date1904)
    )
    assert [cell[-1] for cell in actual] == list(dates.values())


def test_delimited_records_preserve_row_numbers_and_text(spark):
    content = b'\xef\xbb\xbfa, \r\n"x,""y""\r\nz", b \r\n\r\nNA,null\nC:\\scans\\'
    expected = [
        (2, 1, "A", 'x,"y"\r\nz'),
        (2, 2, None, " b "),
        (5, 1, "A", "C:\\scans\\"),
    ]
    assert cells(spark, "x.csv", content) == expected


@pytest.mark.parametrize("name", ["x.tsv", "x.xlsx"])
def test_reads_large_file_in_blocks_without_truncating_long_cells(spark, name):
    long_text = "n" * 300_000
    texts = ["a", *map(str, range(10_000)), long_text]
    rows = "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in range(len(texts)))
    xlsx_bytes = make_workbook_from_xml(
        rows, strings="".join(f"<si><t>{text}</t></si>" for text in texts)
    )
    content = xlsx_bytes if name.endswith(".xlsx") else "\n".join(texts).encode()
    sheets_df = read_sheets(make_export_files_df(spark, {name: content}))
    assert sheets_df.count() > 1
    assert_rows_equal(file_records(sheets_df).select("line_count"), [(10_001,)])
    expected = [(i + 2, str(i)) for i in range(10_000)] + [(10_002, long_text)]
    assert_rows_equal(
        explode_sheet_cells(sheets_df).select("row_no", "cell_text"), expected
    )


_CELL_STRATEGY = st.decimals(-(10**9), 10**9, places=4).map(str) | st.sampled_from(
    ["", "$5"]
)
_LINE_STRATEGY = st.tuples(
    st.sampled_from(["2025-01-31", "Jan_2025", "2/1/2025", "Total"]),
    _CELL_STRATEGY,
    _CELL_STRATEGY,
    _CELL_STRATEGY,
)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(_LINE_STRATEGY, min_size=20),
    st.integers(1, 6),
    st.randoms(use_true_random=False),
)
def test_totals_are_independent_of_file_count_format_and_column_order(
    spark, lines, num_files, rng
):
    system, files = FILE_SYSTEMS["b"], {}
    for file_no in range(num_files):
        column_order = rng.sample(range(4), 4)
        rows = [
            [row[i] for i in column_order]
            for row in [list(system.columns), *lines[file_no::num_files]]
        ]
        formats = {
            "xlsx": workbook(*rows),
            "csv": "\n".join(map(",".join, rows)).encode(),
        }
        suffix = rng.choice(sorted(formats))
        files[f"b/P/{file_no}.{suffix}"] = formats[suffix]
    expected = defaultdict(lambda: [0, 0, 0])
    for date_cell, *amounts in lines:
        if day := parse_date_cell(date_cell, underscores=True):
            month_totals = expected[f"{day:%Y-%m}"]
            month_totals[:] = (
                total + (amount_of(amount) or 0)
                for total, amount in zip(month_totals, amounts)
            )
    totals_df = aggregate_by_period(
        sheets_to_lines(
            read_exports(make_export_files_df(spark, files), [system]), [system]
        )
    )
    assert_rows_equal(
        totals_df.select("period", *MEASURES),
        [(month, *sums) for month, sums in expected.items()],
    )


def test_invalid_file_reports_first_rejection_reason_and_yields_no_lines(spark):
    # Each of these files is intentionally invalid.
    valid_workbook = workbook(["Charges"], [1])
    files = {
        "empty.xls": (b"", "empty_file"),
        "legacy.xls": (valid_workbook, "legacy_format"),
        "cut.xlsx": (valid_workbook[:-40], "damaged_workbook"),
        "text.xlsx": (b"Charges\n1", "damaged_workbook"),
        "half.xlsx": (
            make_workbook_from_xml(HEADER_ROW + "<row><c><v>1</v></c></row><row>"),
            "damaged_workbook",
        ),
        "index.xlsx": (
            make_workbook_from_xml('<row><c t="s"><v>4</v></c></row>'),
            "damaged_workbook",
        ),
        "latin.csv": (b"a\n1,2\n\xe9", "not_utf8"),
        "long.csv": (b"a,A\n1,2\n1,2,", "bad_record"),
        "open.tsv": (b'a\n1\n"2\n3\n', "bad_record"),
        "open at end.csv": (b'a\n"', "bad_record"),
        "mark.csv": (b"\xef\xbb\xbf", "no_header"),
        "low.xlsx": (
            make_workbook_from_xml('<row r="2"><c><v>1</v></c></row>'),
            "no_header",
        ),
        "twice.xlsx": (workbook(["charges", "Charges "], [1, 2]), "header_clash"),
    }
    files_df = make_export_files_df(
        spark, {f"b/P/{name}": content for name, (content, _) in files.items()}
    )
    sheets_df = read_sheets(select_exports(files_df, ["b"]))
    rejected = rejections(sheets_df).collect()
    assert {row.file_path[4:]: row.reason for row in rejected} == {
        n: r for n, (_, r) in files.items()
    }
    assert all(row.error for row in rejected)
    assert explode_sheet_cells(sheets_df).isEmpty()


def test_corrupt_workbooks_do_not_fail_the_job(spark):
    # Fuzz the reader by overwriting random bytes of a valid workbook.
    rng = random.Random(1)
    valid_workbook = workbook(["Charges", "Name"], [1, "x"])
    files = {}
    for file_no in range(3_000):
        content = bytearray(valid_workbook)
        for _ in range(rng.randint(1, 4)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        files[f"{file_no}.xlsx"] = bytes(content)
    outcomes = file_records(read_sheets(make_export_files_df(spark, files))).groupBy(
        "reason", "line_count"
    )
    assert_rows_equal(
        outcomes.count().drop("count"), [(None, 1), ("damaged_workbook", 0)]
    )


def test_directory_and_file_table_yield_same_exports(spark, tmp_path):
    exports = [
        "b/Dr A+B/a.csv",
        "b/100% Cl\xednica/a%20b [1].csv",
        "b/007/a.tsv",
        "b/x=1/a.csv",
    ]
    exports += [
        "b/007/_draft.csv",
        "b/007/._fork.csv",
        "b/_Unit/a.csv",
        "b/007/10:30.csv",
    ]
    ignored = [
        "b/P/~$a.xlsx",
        "b/P/notes.txt",
        "b/P/A.XLSX",
        "b/a.xlsx",
        "b/P/old/a.csv",
        "z/P/a.csv",
    ]
    files = {path: path.encode() for path in exports + ignored} | {"b/P/empty.csv": b""}
    expected = [(path, *path.split("/")[:2], path) for path in exports]
    expected += [("b/P/empty.csv", "b", "P", "empty_file")]
    root = write_file_tree(tmp_path / "in [2025]", files)
    for files_df in (
        make_export_files_df(spark, files),
        read_tree(spark, root),
        read_tree(spark, f"file:{root}/"),
    ):
        sheets_df = read_sheets(select_exports(files_df, ["b"]))
        content = F.coalesce("reason", F.array_join("raw_headers", ""))
        assert_rows_equal(
            sheets_df.select("file_path", "source_system", "practitioner", content),
            expected,
        )


def test_spark_file_listing_preserves_special_characters_in_paths(spark, tmp_path):
    files = {"Dr A+B/100% Cl\xednica/a%20b [1].csv": b"1", "x=1/a.csv": b"2"}
    root = write_file_tree(tmp_path / "in [2025]", files)
    assert_rows_equal(read_files(spark, root).drop("modified_at"), files.items())
    assert_rows_equal(
        read_tree(spark, f"{root}/x=1/a.csv").drop("modified_at"), [("a.csv", b"2")]
    )


def test_rejects_file_removed_after_listing(spark, tmp_path):
    listed_df = read_tree(spark, write_file_tree(tmp_path, {"b/P/a.csv": b"a\n1"}))
    missing_df = listed_df.withColumn("file_path", F.lit("b/P/gone.csv"))
    rejected_df = rejections(read_sheets(select_exports(missing_df, ["b"])))
    assert_rows_equal(rejected_df.select("reason"), [("not_accessible",)])


def test_ledger_headers_must_match_exactly(spark, tmp_path):
    header = ["matchkey ", *reversed(LEDGER_HEADER)]
    files = {
        "l.xlsx": workbook(header, ["x", 3, "text", 1.5, " K "], ["x"]),
        "~$l.xlsx": b"lock",
    }
    expected = [
        ("l.xlsx", 2, " K ", Decimal("1.5"), None, 3, None),
        ("l.xlsx", 3, *[None] * 5),
    ]
    assert_rows_equal(
        read_ledger(ledger_files(spark, write_file_tree(tmp_path, files))), expected
    )


@pytest.mark.parametrize(
    "content", [b"not a workbook", workbook(["matchkey", *LEDGER_HEADER[1:]])]
)
def test_invalid_ledger_workbook_raises_with_file_path(spark, content):
    files_df = make_export_files_df(
        spark, {"good.xlsx": workbook(LEDGER_HEADER), "iso/bad.xlsx": content}
    )
    with pytest.raises(LedgerError, match="iso/bad.xlsx"):
        read_ledger(files_df)


@pytest.mark.parametrize("name", ["out [1].xlsx", "out.csv", "out.tsv", "out.parquet"])
def test_values_round_trip_in_all_output_formats(spark, tmp_path, name):
    texts = [
        "007",
        "NA",
        "",
        None,
        " padded\t",
        'a,"b"\\',
        "<&>",
        "two\r\nlines",
        "_x0041_\x01",
        "=1+1",
    ]
    amounts = [
        Decimal("123456789012345678901234.5678"),
        Decimal("-0.0001"),
        None,
        Decimal(0),
    ] * 3
    rates = [float("inf"), 0.1 + 0.2, None, -87.5, 1e-10] * 2
    rows = list(zip(texts, amounts, rates))
    df = make_df(spark, "`Dr. Name` string, amount decimal(28,4), rate double", rows)
    assert set(
        write_table(df, str(tmp_path / name), order_by=["Dr. Name"]).collect()
    ) == set(rows)


@pytest.mark.parametrize("name", ["notes", "notes/old.xlsx", "folder.xlsx"])
def test_does_not_overwrite_destination_with_unrelated_files(spark, tmp_path, name):
    files = {
        "notes/old.xlsx": b"kept",
        "folder.xlsx/mine.xlsx": b"kept",
        "folder.xlsx/_SUCCESS": b"",
    }
    with pytest.raises(FileExistsError, match="left alone"):
        write_table(
            spark.range(3),
            f"{write_file_tree(tmp_path, files)}/{name}",
            order_by=["id"],
        )
    assert {path: (tmp_path / path).read_bytes() for path in files} == files


@pytest.mark.parametrize(
    "foreign", ["ledger-20250131.xlsx", "year=2024/part-0.parquet", "part-0.parquet"]
)
@pytest.mark.parametrize("name", ["out", "out.xlsx"])
def test_does_not_overwrite_unrelated_files_named_like_outputs(
    spark, tmp_path, name, foreign
):
    df = spark.range(3).withColumn("system", F.lit("a"))
    write_table(df, str(tmp_path / "ours" / name), "system", ["id"])
    for output_dir in (tmp_path / "ours" / name, tmp_path / "theirs" / name):
        with pytest.raises(FileExistsError, match="left alone"):
            write_table(
                df, write_file_tree(output_dir, {foreign: b"kept"}), "system", ["id"]
            )
        assert (output_dir / foreign).read_bytes() == b"kept"


def test_workbook_write_skips_rename_and_oversized_cell_fails_without_partial_file(
    spark, tmp_path
):
    def write(length: int) -> None:
        df = make_df(
            spark,
            "id int, names string",
            [(1, "short"), (2, "\U0001f3e5" + "x" * (length - 2))],
        )
        with patch.object(Folder, "rename", side_effect=AssertionError):
            write_workbooks(df, str(tmp_path / "r.xlsx"), ["id"])

    with pytest.raises(Exception, match="column 'names' has a text of more than 32767"):
        write(32_768)
    assert [entry.name for entry in tmp_path.glob("r.xlsx/*")] == ["_tieout"]
    write(32_767)
    assert sorted(entry.name for entry in tmp_path.glob("r.xlsx/*")) == [
        "_SUCCESS",
        "_tieout",
        "r-00001.xlsx",
    ]


def test_oversized_text_round_trips_through_continuation_columns(spark, tmp_path):
    texts = [
        None,
        "",
        "x" * 32_767,
        "y" * 32_766 + "\U0001f3e5",
        "short",
        "".join(f" {n}&" for n in range(15_000)),
    ]
    expected = [(i, text, "mine") for i, text in enumerate(texts)]
    df = make_df(spark, "id int, names string, other string", expected).toDF(
        "id", "names", "names (continued 3)"
    )
    assert_rows_equal(
        write_table(df, str(tmp_path / "r.xlsx"), order_by=["id"]), expected
    )
    header, *rows = (
        row
        for _, row in read_first_sheet((tmp_path / "r.xlsx/r-00001.xlsx").read_bytes())
    )
    assert header == [
        "id",
        "names",
        "names (continued 2)",
        "names (continued 4)",
        "names (continued 3)",
    ]
    assert (
        max(len(cell.encode("utf-16-le")) for row in rows for cell in row if cell)
        == 2 * 32_767
    )


def test_workbooks_are_written_in_sort_order_and_rerun_removes_stale_files(
    spark_at_scale, tmp_path
):
    path = tmp_path / "report.xlsx"
    for row_count, file_nos in ((25, ["1", "2", "3"]), (10, ["1"]), (0, [])):
        df = spark_at_scale.range(row_count, numPartitions=4).selectExpr(
            "-(id div 2) AS n", "id"
        )
        write_workbooks(df, str(path), ["n"], rows_per_workbook=10, omit=["id"])
        visible_files = sorted(
            entry.name for entry in path.iterdir() if entry.name[0] not in "._"
        )
        assert visible_files == [f"report-0000{file_no}.xlsx" for file_no in file_nos]
        values = sorted(-(i // 2) for i in range(row_count))
        expected = [(i // 10 + 1, i % 10 + 2, value) for i, value in enumerate(values)]
        assert_rows_equal(
            read_workbooks(spark_at_scale, str(path), df.select("n").schema), expected
        )


def test_read_workbooks_returns_all_rows_after_interrupted_rename_and_fails_on_corrupt_file(
    spark, tmp_path
):
    df, path = spark.range(5), tmp_path / "r.xlsx"
    with patch.object(Folder, "arrow_uri", return_value=None):
        with patch.object(
            Folder, "rename", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            write_workbooks(df, str(path), ["id"], rows_per_workbook=2)
        result_df = read_workbooks(spark, str(path), df.schema)
        assert_rows_equal(result_df, [(n // 2 + 1, n % 2 + 2, n) for n in range(5)])
        write_workbooks(df, str(path), ["id"], rows_per_workbook=2)
    assert sorted(entry.name for entry in path.glob("[!._]*")) == [
        f"r-0000{n}.xlsx" for n in (1, 2, 3)
    ]

    write_workbooks(df, str(path), ["id"], rows_per_workbook=2)
    (path / "r-00002.xlsx").write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="r-00002.xlsx: BadZipFile"):
        read_workbooks(spark, str(path), df.schema).collect()


def test_written_workbook_has_numeric_text_and_empty_cells(spark, tmp_path):
    schema = "name string, amount decimal(18,4), missing double, rate double"
    df = make_df(spark, schema, [("007", "1.5", None, float("inf"))])
    write_workbooks(df, str(tmp_path / "r.xlsx"), ["name"])
    archive = zipfile.ZipFile(tmp_path / "r.xlsx" / "r-00001.xlsx")
    assert archive.testzip() is None and archive.comment == b"\n"
    sheet_xml = archive.read("xl/worksheets/sheet1.xml").decode()
    format_text_cell = (
        '<c r="{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'.format
    )
    assert (
        f'{format_text_cell("A2", "007")}<c r="B2"><v>1.5000</v></c>{format_text_cell("D2", "inf")}'
        in sheet_xml
    )
