"""Feed workbooks (.xlsx) decoded in parallel on the executors.

Each workbook is one row of a binary file table (path, content).  A small
per-file decoder reads the first sheet's cells from the zip of XML parts;
Spark spreads the files over tasks with ``mapInArrow``.  A workbook cannot be
split, so parallelism is per file.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Callable
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldflow.functions import commercial_order_number, lenient_long, occurrence_order_number
from fieldflow.schemas import (
    COMMERCIAL,
    EMERGENCY,
    LOOKUP_HEADERS,
    LOOKUP_LISTS,
    USED_LOOKUP_LISTS,
)
from fieldflow.tables import MissingInputError

# Required headers per feed, in shared-column order.
REQUIRED_HEADERS = {
    COMMERCIAL: ["PREFIXO", "SS_NUMERO", "MUNICIPIO", "TIPO_SERVICO", "SUBTIPO_SERVICO",
                 "EFETIVIDADE_VISITA", "DATA_SOLICITACAO", "INICIO_DESLOCAMENTO",
                 "FIM_DESLOCAMENTO", "INICIO_EXECUCAO", "FIM_EXECUCAO"],
    EMERGENCY: ["PREFIXO", "OCORRENCIA", "MUNICIPIO", "CAUSA", "MOTIVO_RECLAMACAO",
                "EFETIVIDADE", "DATA_ABERTURA", "INICIO_DESLOCAMENTO", "FIM_DESLOCAMENTO",
                "INICIO_EXECUCAO", "FIM_EXECUCAO"],
}
TEXT_FIELDS = ["crew", "order_ref", "city", "order_type", "order_subtype", "outcome"]
TIME_FIELDS = ["requested_at", "travel_start", "travel_end", "work_start", "work_end"]

DECODED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("status", T.StringType()),
     T.StructField("row_no", T.IntegerType()), T.StructField("channel", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_FIELDS]
    + [T.StructField(c, T.TimestampNTZType()) for c in TIME_FIELDS])

ROW_COLUMNS = ["path", "row_no", "channel", *TEXT_FIELDS, *TIME_FIELDS]

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
TEXT_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")


def channel_of(path: str) -> str | None:
    if "/comercial/" in path:
        return COMMERCIAL
    if "/emergencial/" in path:
        return EMERGENCY
    return None


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{NS}t"))


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in cleaned for ch in "ymdhs")


def _first_sheet(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find(f"{NS}sheets/{NS}sheet")
        rid = sheet.get(f"{REL_NS}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError, ET.ParseError):
        pass
    return next(n for n in sorted(names) if n.startswith("xl/worksheets/"))


def _workbook_settings(zf: zipfile.ZipFile) -> tuple[set, dt.datetime]:
    """Style indexes that format dates, and the workbook's day-zero."""
    epoch = EPOCH_1900
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        pr = wb.find(f"{NS}workbookPr")
        if pr is not None and pr.get("date1904") in ("1", "true"):
            epoch = EPOCH_1904
    except KeyError:
        pass
    date_styles = set()
    if "xl/styles.xml" in zf.namelist():
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in styles.iter(f"{NS}numFmt")}
        xfs = styles.find(f"{NS}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{NS}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(i)
    return date_styles, epoch


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall(f"{NS}si")]


def _number_text(v: str) -> str:
    """A number cell as its integer digits ('3100009653.0' gives '3100009653')."""
    try:
        num = float(v)
    except ValueError:
        return v
    return str(int(num)) if num == int(num) else v


def _sheet_cells(zf: zipfile.ZipFile, sheet: str, shared: list[str], date_styles: set):
    """Yield (row_no, {column index: (kind, value)}) for rows with at least one cell."""
    with zf.open(sheet) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != f"{NS}row":
                continue
            cells = {}
            for c in elem.findall(f"{NS}c"):
                ref, kind, style = c.get("r", ""), c.get("t", "n"), int(c.get("s", "0"))
                v = c.find(f"{NS}v")
                if kind == "inlineStr":
                    is_node = c.find(f"{NS}is")
                    value = ("text", _text_of(is_node) if is_node is not None else "")
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    value = ("text", shared[int(v.text)])
                elif kind in ("str", "e"):
                    value = ("text", v.text)
                elif kind == "b":
                    value = ("text", v.text)
                else:
                    value = ("date" if style in date_styles else "number", v.text)
                cells[_column_index(ref)] = value
            if cells:
                yield int(elem.get("r")), cells
            elem.clear()


def _time_value(cell, epoch: dt.datetime):
    if cell is None:
        return None
    kind, value = cell
    if kind == "date":
        seconds = round(float(value) * 86400)
        return epoch + dt.timedelta(seconds=seconds)
    if kind == "text" and TEXT_TIME.match(value):
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d %H:%M")
        except ValueError:
            return None
    return None


def _text_value(cell):
    if cell is None:
        return None
    kind, value = cell
    return value if kind == "text" else _number_text(value)


# What reading a damaged workbook may raise.
DAMAGE = (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError, EOFError, StopIteration, OSError,
          zipfile.LargeZipFile, zlib.error, TypeError, IndexError, OverflowError, NotImplementedError)


def _open_sheet(content: bytes):
    """Column index by header, the rows below the header, and day zero of a first sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    date_styles, epoch = _workbook_settings(zf)
    rows = _sheet_cells(zf, _first_sheet(zf), _shared_strings(zf), date_styles)
    first = next(rows, None)
    headers = {} if first is None else {idx: _text_value(cell) for idx, cell in first[1].items()}
    return {name: idx for idx, name in headers.items() if name is not None}, rows, epoch


def decode_workbook(path: str, content: bytes) -> list[dict]:
    """Rows of one workbook, or a single status row when it is rejected."""
    channel = channel_of(path)
    base = {"path": path, "channel": channel}
    try:
        by_name, rows, epoch = _open_sheet(content)
        required = REQUIRED_HEADERS.get(channel)
        if required is None or any(h not in by_name for h in required):
            return [{**base, "status": "missing_header"}]
        cols = [by_name[h] for h in required]
        out = []
        for row_no, cells in rows:
            rec = {**base, "status": "ok", "row_no": row_no}
            for name, idx in zip(TEXT_FIELDS, cols[:6]):
                rec[name] = _text_value(cells.get(idx))
            for name, idx in zip(TIME_FIELDS, cols[6:]):
                rec[name] = _time_value(cells.get(idx), epoch)
            out.append(rec)
        return out
    except DAMAGE:
        return [{**base, "status": "unreadable"}]


def decode_lookup_workbook(path: str, content: bytes) -> list[dict]:
    """Rows of one lookup workbook as text, or a single status row when it is rejected.

    Lists that no feed is joined to may be absent.
    """
    try:
        by_name, rows, _ = _open_sheet(content)
        columns = {}
        for name, header in zip(LOOKUP_LISTS, LOOKUP_HEADERS):
            columns |= {name: by_name.get(header), f"{name}_id": by_name.get(f"ID {header}")}
        if any(columns[c] is None for name in USED_LOOKUP_LISTS for c in (name, f"{name}_id")):
            return [{"path": path, "status": "missing_header"}]
        return [{"path": path, "status": "ok"}
                | {name: _text_value(cells.get(idx)) for name, idx in columns.items()}
                for _, cells in rows]
    except DAMAGE:
        return [{"path": path, "status": "unreadable"}]


ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("status", pa.string()), ("row_no", pa.int32()),
     ("channel", pa.string())]
    + [(c, pa.string()) for c in TEXT_FIELDS]
    + [(c, pa.timestamp("us")) for c in TIME_FIELDS])


def _decoded(files: DataFrame, decode: Callable[[str, bytes], list[dict]], arrow: pa.Schema,
             schema: T.StructType) -> DataFrame:
    """``decode`` applied to every file of a listing, each file in one task.

    A listing may be stored in one piece, so its files are first dealt out by path.
    """
    def batches_of(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                yield pa.RecordBatch.from_pylist(decode(path, content or b""), schema=arrow)

    tasks = max(1, files.count())
    spread = files.select("path", "content").repartitionByRange(tasks, "path")
    return spread.mapInArrow(batches_of, schema)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """All workbooks of a (path, content) table, decoded: one row per data row.

    Rejected workbooks give one row with ``status`` 'unreadable' or
    'missing_header' and no cells; decoded rows have status 'ok'.
    """
    return _decoded(files, decode_workbook, ARROW_SCHEMA, DECODED_SCHEMA)


def decode_lookup_sheet(files: DataFrame) -> DataFrame:
    """The lookup sheet held by the workbooks of a (path, content) table: (id, label) lists side by side.

    IDs that are not numbers become null.  Every lookup workbook is needed, so a
    rejected one, or none at all, stops the job before any feed is read.
    """
    names = [c for name in LOOKUP_LISTS for c in (f"{name}_id", name)]
    texts = ["path", "status", *names]
    decoded = _decoded(files, decode_lookup_workbook, pa.schema([(c, pa.string()) for c in texts]),
                       T.StructType([T.StructField(c, T.StringType()) for c in texts])).persist()
    rejected = decoded.where("status <> 'ok'").select("path", "status").first()
    if rejected:
        raise MissingInputError(f"lookup workbook {rejected.path} is rejected: {rejected.status}")
    if decoded.isEmpty():
        raise MissingInputError("no lookup workbook holds any row")
    return decoded.select(*(lenient_long(F.col(c)).alias(c) if c.endswith("_id") else F.col(c)
                            for c in names))


def decoded_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "ok").select(*ROW_COLUMNS)


def rejected_workbooks(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("status") != "ok")
            .select("path", F.col("status").alias("reason")).distinct())


def workbook_lines(decoded: DataFrame) -> DataFrame:
    """Decoded rows in the line layout of the feeds; their workbook is the source file."""
    ref = F.col("order_ref")
    order_no = (F.when(F.col("channel") == COMMERCIAL, commercial_order_number(ref))
                .otherwise(occurrence_order_number(ref)))
    return decoded_rows(decoded).select(
        "channel", "crew", "order_ref", order_no.alias("order_no"), "city", "order_type",
        "order_subtype", "outcome", *TIME_FIELDS, F.col("path").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
