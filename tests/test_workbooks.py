"""Workbook decoding on small workbooks built here (all values made up for the test)."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from fieldflow.sources.workbooks import decode_workbook, decode_workbooks, decoded_rows, rejected_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
COMMERCIAL_HEADERS = ["PREFIXO", "SS_NUMERO", "MUNICIPIO", "TIPO_SERVICO", "SUBTIPO_SERVICO",
                      "EFETIVIDADE_VISITA", "DATA_SOLICITACAO", "INICIO_DESLOCAMENTO",
                      "FIM_DESLOCAMENTO", "INICIO_EXECUCAO", "FIM_EXECUCAO", "OBSERVACAO"]


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref, value, shared):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def build_workbook(rows, date1904=False):
    shared = sorted({v for r in rows for c in r if c and c[0] == "s" for v in [c[1]]})
    sheet = "".join(
        f'<row r="{i + 1}">' + "".join(_cell(f"{_col(j)}{i + 1}", c, shared) for j, c in enumerate(r))
        + "</row>" for i, r in enumerate(rows) if any(r))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.'
                   'openxmlformats.org/officeDocument/2006/relationships">'
                   + ('<workbookPr date1904="1"/>' if date1904 else "")
                   + '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
    return buf.getvalue()


def _header(names):
    return [("inline", h) for h in names]


def test_decode_rows_types_and_dates():
    rows = [_header(COMMERCIAL_HEADERS),
            [("s", "PRI0001"), ("n", "3100009653"), ("inline", "CIDADE"), ("s", "TIPO"),
             ("s", "SUB"), ("inline", "NÃO EFETIVA"), ("date", "45292.5"),
             ("inline", "2024-01-01 12:30"), ("inline", "junk"), None, ("n", "45292.25"),
             ("inline", "obs")],
            [None] * 12,
            [None, None, ("inline", "SÓ CIDADE")] + [None] * 9]
    out = decode_workbook("x/comercial/a.xlsx", build_workbook(rows))
    assert [r["row_no"] for r in out] == [2, 4]
    r = out[0]
    assert (r["crew"], r["order_ref"], r["city"], r["outcome"]) == (
        "PRI0001", "3100009653", "CIDADE", "NÃO EFETIVA")
    assert r["requested_at"] == dt.datetime(2024, 1, 1, 12, 0)
    assert r["travel_start"] == dt.datetime(2024, 1, 1, 12, 30)
    assert r["travel_end"] is None and r["work_start"] is None
    assert r["work_end"] is None  # a number without a date style is not a time
    assert out[1]["crew"] is None and out[1]["city"] == "SÓ CIDADE"


def test_date1904_and_rejections(spark):
    good = build_workbook([_header(COMMERCIAL_HEADERS),
                           [("inline", "PRI1")] + [None] * 5 + [("date", "0")] + [None] * 5],
                          date1904=True)
    assert decode_workbook("x/comercial/g.xlsx", good)[0]["requested_at"] == dt.datetime(1904, 1, 1)
    missing = build_workbook([_header(COMMERCIAL_HEADERS[:5] + ["EFETIVIDADE"]),
                              [("inline", "PRI1")]])
    truncated = good[: len(good) // 2]  # deliberately cut short, made up for the test
    files = spark.createDataFrame(
        [("x/comercial/g.xlsx", good), ("x/comercial/m.xlsx", missing),
         ("x/emergencial/t.xlsx", truncated)], "path string, content binary")
    decoded = decode_workbooks(files)
    assert decoded_rows(decoded).count() == 1
    reasons = {r.path: r.reason for r in rejected_workbooks(decoded).collect()}
    assert reasons == {"x/comercial/m.xlsx": "missing_header", "x/emergencial/t.xlsx": "unreadable"}


def test_each_workbook_is_decoded_in_its_own_task(spark):
    content = build_workbook([[("s", h) for h in COMMERCIAL_HEADERS], [("s", "crew")]])
    files = spark.createDataFrame([(f"/comercial/{i}.xlsx", content) for i in range(6)],
                                  "path string, content binary").coalesce(1)
    decoded = decode_workbooks(files).select("path", F.spark_partition_id().alias("task"))
    assert len({row.task for row in decoded.collect()}) == decoded.count() == 6
