"""Archive and workbook readers and the jobs on them, over files that the tests build."""

import csv
import datetime as dt
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

from tallyline.plans import downloads as jobs
from tallyline.sources import downloads as D
from tests.oracle import canon_rows

R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
FILES = "path string, content binary"


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return out.getvalue()


def _rows(path):
    return pq.read_table(path).to_pylist()


def _xlsx(cells):
    """A minimal workbook holding exactly ``cells`` (one file's rows)."""
    sheets = sorted({(c["sheet_no"], c["sheet_name"]) for c in cells})
    strings, formats = [], ["General"]
    for c in cells:
        if c["cell_type"] == "s" and c["cell_value"] not in strings:
            strings.append(c["cell_value"])
        if c["number_format"] not in formats:
            formats.append(c["number_format"])
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>" + "".join(
            f'<sheet name="{escape(name)}" sheetId="{no}" r:id="rId{no}"/>' for no, name in sheets) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{no}" Type="{R}/worksheet" Target="worksheets/sheet{no}.xml"/>' for no, _ in sheets)
                    + f'<Relationship Id="s" Type="{R}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
                    f'<Relationship Id="f" Type="{R}/styles" Target="styles.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/styles.xml", f"<styleSheet {ns}><numFmts>" + "".join(
            f'<numFmt numFmtId="{164 + i}" formatCode="{escape(f)}"/>' for i, f in enumerate(formats[1:]))
            + "</numFmts><cellXfs>" + '<xf numFmtId="0"/>' + "".join(
            f'<xf numFmtId="{164 + i}"/>' for i in range(len(formats) - 1)) + "</cellXfs></styleSheet>")
        for no, _ in sheets:
            body = []
            for c in sorted((c for c in cells if c["sheet_no"] == no), key=lambda c: (c["row_no"], c["col_no"])):
                col, n = "", c["col_no"]
                while n:
                    n, rem = divmod(n - 1, 26)
                    col = chr(65 + rem) + col
                ref, style = f"{col}{c['row_no']}", formats.index(c["number_format"])
                if c["cell_type"] == "s":
                    body.append(f'<c r="{ref}" t="s" s="{style}"><v>{strings.index(c["cell_value"])}</v></c>')
                else:
                    body.append(f'<c r="{ref}" s="{style}"><v>{escape(c["cell_value"])}</v></c>')
            zf.writestr(f"xl/worksheets/sheet{no}.xml", f"<worksheet {ns}><sheetData>" + "".join(body) + "</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_give_back_the_cells_they_were_built_from(spark, small_root):
    cells = _rows(os.path.join(small_root, "sheet_cells.parquet"))
    by_file = {}
    for c in cells:
        by_file.setdefault(c["file_name"], []).append(c)
    back = D.workbook_cells(spark.createDataFrame([(name, _xlsx(rows)) for name, rows in by_file.items()], FILES))
    assert canon_rows([tuple(r) for r in back.collect()]) == canon_rows([tuple(c[k] for k in back.columns) for c in cells])


def test_unusual_cells(spark):
    # A made-up sheet: runs, escapes, errors, empty and unplaced cells.
    sheet = """<worksheet xmlns="m"><sheetData>
      <row r="2"><c r="AB2" t="inlineStr"><is><r><t>two </t></r><r><t>runs </t></r><rPh><t>no</t></rPh></is></c></row>
      <row><c t="str"><f>A1</f><v>a_x0041_&amp;</v></c><c s="1"><v>1.50E-2</v></c><c s="1"/><c t="e"><v>#N/A</v></c>
      <c t="b"><v>1</v></c><c t="s"><v>0</v></c></row></sheetData></worksheet>"""
    book = _zip({
        "xl/workbook.xml": f'<workbook xmlns="m" xmlns:r="{R}"><sheets><sheet name="One" sheetId="7" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="p"><Relationship Id="a" Type="t/worksheet" Target="worksheets/sheet9.xml"/>'
        '<Relationship Id="b" Type="t/sharedStrings" Target="sharedStrings.xml"/><Relationship Id="c" Type="t/styles" Target="styles.xml"/></Relationships>',
        "xl/sharedStrings.xml": '<sst xmlns="m"><si><t xml:space="preserve"> kept </t></si></sst>',
        "xl/styles.xml": '<styleSheet xmlns="m"><cellXfs><xf numFmtId="0"/><xf numFmtId="10"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet9.xml": sheet,
    })
    files = spark.createDataFrame([("a", book), ("cut", book[:-40]), ("page", b"<html>"), ("null", None)], FILES)
    got = sorted(tuple(r)[1:] for r in D.workbook_cells(files).collect())
    assert got == [
        (1, "One", 2, 28, "s", "General", "two runs "), (1, "One", 3, 1, "s", "General", "aA&"),
        (1, "One", 3, 2, "n", "0.00%", "1.50E-2"), (1, "One", 3, 6, "s", "General", " kept "),
    ]
    assert {tuple(r) for r in D.workbook_faults(files).collect()} == {("cut", "unreadable"), ("page", "unreadable"), ("null", "unreadable")}
    assert D.workbook_cells(files.limit(0)).count() == 0


def test_archives_give_back_the_rows_they_were_built_from(spark, small_root):
    rows = _rows(os.path.join(small_root, "release_rows.parquet"))
    by_archive = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        by_archive.setdefault((r["archive"], r["member"]), []).append(r)
    files = []
    for (archive, member), members in by_archive.items():
        out = io.StringIO()
        lines = csv.writer(out)
        lines.writerow("Group" if c == "group_name" else c.upper() for c in D.RELEASE_COLUMNS)
        lines.writerows([r[c] for c in D.RELEASE_COLUMNS] for r in members)
        files.append((archive, _zip({"notes.txt": "not the data", member: out.getvalue().encode("latin-1")})))
    back = D.archive_rows(spark.createDataFrame(files, FILES), [".csv"]).drop("line_no")
    assert canon_rows([tuple(r) for r in back.collect()]) == canon_rows([tuple(r[c] or None for c in back.columns) for r in rows])


# Made-up archive members: quoted commas, quotes and line breaks, blank lines, spare fields, other bytes than ASCII.
MEMBER = 'Period,Series_reference,Data_value,Group\r\n\r\n2020.03,A,1.5,"x, ""y""\nz\x85",\r\n2020.03,A, 2.5\r\n2020.06,A,\r\n\r\n'


def test_unusual_archive_members(spark):
    good = _zip({"guide.csv": "a", "csv/lfs-1.csv": MEMBER.encode("latin-1"), "lfs-2.csv": "b"})
    files = spark.createDataFrame([("a", good), ("cut", good[:-30]), ("other", _zip({"LFS.csv": "a"})), ("blank", _zip({"lfs": ""}))], FILES)
    got = D.archive_rows(files).select("archive", "member", "line_no", "period", "data_value", "group_name", "status").collect()
    assert [tuple(r) for r in got] == [
        ("a", "csv/lfs-1.csv", 2, "2020.03", "1.5", 'x, "y"\nz\x85', None),
        ("a", "csv/lfs-1.csv", 3, "2020.03", " 2.5", None, None),
        ("a", "csv/lfs-1.csv", 4, "2020.06", None, None, None),
    ]
    assert {tuple(r) for r in D.archive_faults(files).collect()} == {("cut", "unreadable"), ("other", "no data file")}


def test_history_keeps_first_and_latest_figures(spark, tmp_path):
    def member(*values):
        return _zip({"lfs.csv": "series_reference,period,data_value\n" + "".join(f"{s},{p},{v}\n" for s, p, v in values)})

    archives = [
        ("r2", member(("A", "2020.03", "5"), ("A", "2020.03", "7"), ("A", "2020.06", ".."), ("A", "bad", "1"))),
        ("r1", member(("A", "2020.03", "4"), ("A", "2020.06", "9"))),
    ]
    spark.createDataFrame(archives, FILES).write.parquet(str(tmp_path / "release_archives.parquet"))
    current = spark.createDataFrame([("r3", "A", "2020.09", "1")], "archive string, series_reference string, period string, data_value string")
    spark.createDataFrame([], D.archive_rows(spark.createDataFrame(archives, FILES)).schema).unionByName(current, allowMissingColumns=True).write.parquet(
        str(tmp_path / "release_rows.parquet"))
    got = jobs.release_history(spark, str(tmp_path), str(tmp_path / "history")).orderBy("period").collect()
    assert [tuple(r) for r in got] == [
        ("A", dt.date(2020, 3, 1), 6.0, "r2", 4.0, "r1", 2), ("A", dt.date(2020, 6, 1), 9.0, "r1", 9.0, "r1", 1),
        ("A", dt.date(2020, 9, 1), 1.0, "r3", 1.0, "r3", 1),
    ]
