"""Decoding hand-built workbooks: sheets, strings, dates, formulas, errors and broken files."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import tempfile
import zipfile

import pytest

from edustar import jobs

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _cell(ref, value, kind=None, style=None):
    s = f' s="{style}"' if style is not None else ""
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"{s}><is><r><t>{value[0]}</t></r><r><t>{value[1]}</t></r></is></c>'
    if kind == "formula":
        return f'<c r="{ref}"{s}><f>SUM(A1:A2)</f><v>{value}</v></c>'
    t = f' t="{kind}"' if kind else ""
    return f'<c r="{ref}"{t}{s}><v>{value}</v></c>'


def _sheet(rows):
    body = "".join(f'<row r="{n}">{"".join(cells)}</row>' for n, cells in rows)
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def make_workbook(data_rows, strings, date1904=False, with_decoy=True, list_missing_sheet=False) -> bytes:
    """A minimal .xlsx whose first listed sheet is stored second, after a decoy sheet."""
    sheets = f'<sheet name="Data" sheetId="2" r:id="{"rId9" if list_missing_sheet else "rId2"}"/>'
    if with_decoy:
        sheets += '<sheet name="Notes" sheetId="1" r:id="rId1"/>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    workbook = f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{sheets}</sheets></workbook>'
    rels = (
        f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId3" Type="{REL}/styles" Target="styles.xml"/>'
        f'<Relationship Id="rId4" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>"
    )
    styles = (
        f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="r1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", _sheet([(1, [_cell("A1", "decoy", "str")])]))
        z.writestr("xl/worksheets/sheet2.xml", _sheet(data_rows))
    return buf.getvalue()


HEADERS = ["Transaction_ID", "User_ID", "Date", "Price PKR", "Product Category", "Revenue Model", "Payment Status"]
STRINGS = HEADERS + ["Course", "N/A", "Subscription", "Completed", "NULL"]


def header_row():
    return (1, [_cell(f"{chr(65 + i)}1", i, "s") for i in range(len(HEADERS))])


def revenue_workbook(date1904=False):
    # Made-up sales rows covering each kind of cell.
    serial = 45303.5 if not date1904 else 45303.5 - 1462
    return make_workbook(
        [
            header_row(),
            (2, [_cell("A2", "1"), _cell("B2", "10"), _cell("C2", serial, style=1), _cell("D2", "500"), _cell("E2", 7, "s"), _cell("F2", 9, "s"), _cell("G2", 10, "s")]),
            (3, [_cell("A3", "2"), _cell("B3", "10.5"), _cell("C3", serial, style=2), _cell("D3", 8, "s"), _cell("E3", ("Co", "urse"), "inline"), _cell("G3", 11, "s")]),
            (5, [_cell("A5", "3"), _cell("C5", "#DIV/0!", "e"), _cell("D5", "250", "formula"), _cell("E5", "None", "str")]),
        ],
        STRINGS,
        date1904=date1904,
    )


def test_one_rule_decides_what_is_loaded_and_what_is_listed(spark, tmp_path):
    # Made-up cells: an id in a date style is a number; booleans, 1_000 and inf are none.
    rows = [
        header_row(),
        (2, [_cell("A2", "7", style=1), _cell("B2", "1", "b"), _cell("C2", "2024-05-31", "str"), _cell("D2", " -3.5 ", "str")]),
        (3, [_cell("A3", "1_000", "str"), _cell("B3", "inf", "str"), _cell("C3", "45000"), _cell("D3", "1.2e3", "str")]),
        (4, [_cell("A4", 8, "s"), _cell("E4", "12")]),
        (5, ["<c r=\"A5\"/>"]),
    ]
    made = [("landing/revenue/a.xlsx", make_workbook(rows, STRINGS)), ("landing/other/b.xlsx", make_workbook(rows, STRINGS))]
    made += [("landing/profiles/c.xlsx", make_workbook([header_row()], STRINGS)), ("landing/revenue/d.xlsx", b"no archive"), ("landing/revenue/e.xlsx", None)]
    for _ in range(2):  # loading the same files again gives the same tables
        status = jobs.load_workbooks(spark.createDataFrame(made, "path string, content binary"), str(tmp_path))
        assert {tuple(r) for r in status.collect()} == {
            ("landing/revenue/a.xlsx", "loaded", 3, 4),
            ("landing/other/b.xlsx", "unused", 0, 0),
            ("landing/profiles/c.xlsx", "empty", 0, 0),
            ("landing/revenue/d.xlsx", "unreadable", 0, 0),
            ("landing/revenue/e.xlsx", "unreadable", 0, 0),
        }
        loaded = spark.read.parquet(f"{tmp_path}/revenue_rows").orderBy("sheet_row").drop("source_file", "revenue_model", "payment_status")
        assert [tuple(r) for r in loaded.collect()] == [
            (1, 7.0, None, dt.datetime(2024, 5, 31), -3.5, None),
            (2, None, None, None, 1200.0, None),
            (3, None, None, None, None, "12"),
        ]
        listed = {(r.sheet_row, r.position, r.text) for r in spark.read.parquet(f"{tmp_path}/bad_cells").collect()}
        assert listed == {(1, 2, "1"), (2, 1, "1_000"), (2, 2, "inf"), (2, 3, "45000")}
