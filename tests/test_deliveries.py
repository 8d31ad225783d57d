"""Feeds as workbooks and CSV files (all values made up for the test)."""

import datetime as dt

import pytest

from fieldflow.plans.deliveries import unified_from_csv, unified_from_workbooks
from fieldflow.schemas import COMMERCIAL, COMMERCIAL_FEED, EMERGENCY, LOOKUP_HEADERS
from fieldflow.sources.csv_feeds import read_csv_feed
from fieldflow.sources.workbooks import REQUIRED_HEADERS, decode_lookup_sheet
from fieldflow.tables import MissingInputError
from tests.test_workbooks import build_workbook

HEADERS = REQUIRED_HEADERS[COMMERCIAL]


def texts(row):
    return [None if value is None else ("inline", value) for value in row]


def visit(crew, order, hour, outcome="EFETIVA"):
    day = f"2023-05-02 {hour:02d}"
    return [crew, order, "ALFA", "CORTE", "RURAL", outcome, f"{day}:00", f"{day}:10", f"{day}:20",
            f"{day}:25", f"{day}:50"]


def lookup_workbook():
    labels = ["PRI0001", "ALFA", "EFETIVA", "CORTE", "RURAL", "FALTA", "RAIO", "AAA", "LEVE", "P", "K"]
    second = [None, None, None, None, "NÃO EFETIVA", ("n", "0")]
    header = [c for name in LOOKUP_HEADERS for c in (f"ID {name}", name)]
    first = [c for i, name in enumerate(labels) for c in (("n", str(i + 1)), ("inline", name))]
    rest = [("n", "0") if c == ("n", "0") else c and ("inline", c) for c in second]
    rest[4:6] = [("inline", "-"), ("inline", "NÃO EFETIVA")]
    return build_workbook([texts(header), first, rest])


def listing(spark, files):
    return spark.createDataFrame(files, "path string, content binary")


def test_lookup_lists_come_from_a_workbook(spark):
    sheet = decode_lookup_sheet(listing(spark, [("ids.xlsx", bytearray(lookup_workbook()))]))
    rows = sheet.select("crew_id", "crew", "outcome_id", "outcome", "kind_id", "kind").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "PRI0001", 3, "EFETIVA", 11, "K"), (None, None, None, "NÃO EFETIVA", None, None)]
    for content in (b"", b"PK broken", build_workbook([texts(["ID PREFIXO", "PREFIXO"])])):
        with pytest.raises(MissingInputError):
            decode_lookup_sheet(listing(spark, [("ids.xlsx", bytearray(content))]))


def test_lines_may_be_spread_over_workbooks(spark, tmp_path):
    rows = [visit("PRI0001", "11", 8), visit("PIR0001", "12", 9), visit("PRI0001", "11", 8),
            visit("PRI0001", "13", 10, outcome="OUTRA")]
    ids = listing(spark, [("ids.xlsx", bytearray(lookup_workbook()))])

    def unified(name, *parts):
        files = [(f"/x/comercial/{i}.xlsx", bytearray(build_workbook([texts(HEADERS), *map(texts, part)])))
                 for i, part in enumerate(parts)]
        files += [("/x/emergencial/a.xlsx", bytearray(b"damaged")),
                  ("/x/comercial/b.xlsx", bytearray(build_workbook([texts(HEADERS[:-1])])))]
        out = str(tmp_path / name)
        found = unified_from_workbooks(spark, listing(spark, files), ids, out)
        rejected = {r.path[3:]: r.reason for r in spark.read.parquet(f"{out}/rejected_workbooks").collect()}
        assert rejected == {"emergencial/a.xlsx": "unreadable", "comercial/b.xlsx": "missing_header"}
        return sorted(map(tuple, found.collect()), key=str)

    whole = unified("one", rows)
    assert whole == unified("many", rows[:1], rows[1:3], rows[3:], [])
    assert [(r[0], r[1], r[16]) for r in whole] == [
        ("PRI0001", 11, 3), ("PRI0001", 11, 3), ("PRI0001", 12, 3)]
    assert whole[0][6] == dt.datetime(2023, 5, 2, 8)


def write(path, header, rows, mark=b""):
    quote = '"'
    path.parent.mkdir(exist_ok=True)
    lines = [header, *rows]
    text = "\n".join(";".join(
        v if v.isalnum() or not v else f'{quote}{v.replace(quote, quote * 2)}{quote}' for v in line)
        for line in lines) + "\n"
    path.write_bytes(mark + text.encode("utf-8").replace(b"BAD", b"\xff\xc3BAD"))


def test_csv_columns_are_found_by_header_in_every_file(spark, tmp_path):
    folder = tmp_path / "feed"
    row = dict(zip(HEADERS, visit(" PRI0001", "11", 8)))
    odd = row | {"MUNICIPIO": 'A;"B"\r\nÇ\n', "TIPO_SERVICO": "NULL", "SUBTIPO_SERVICO": "é BAD �",
                 "EFETIVIDADE_VISITA": ""}
    write(folder / "a.csv", HEADERS, [[row[h] for h in HEADERS]], b"\xef\xbb\xbf")
    turned = [*reversed(HEADERS), "OBSERVACAO"]
    write(folder / "b.csv", turned, [[(odd | {"OBSERVACAO": "x"})[h] for h in turned]])
    (folder / "empty.csv").write_bytes(b"")
    found = {r.city: r for r in read_csv_feed(spark, str(folder), COMMERCIAL_FEED).collect()}
    assert found["ALFA"].crew == " PRI0001" and found["ALFA"].work_end == row["FIM_EXECUCAO"]
    other = found['A;"B"\r\nÇ\n']
    assert (other.order_type, other.outcome, other.crew) == ("NULL", None, " PRI0001")
    assert other.order_subtype.startswith("é BAD ")
    write(folder / "c.csv", HEADERS[1:], [])
    with pytest.raises(MissingInputError, match="c.csv"):
        read_csv_feed(spark, str(folder), COMMERCIAL_FEED)


def test_csv_files_give_unified_orders(spark, tmp_path):
    write(tmp_path / "com" / "a.csv", HEADERS, [
        [v + ":00" if i > 5 else v for i, v in enumerate(visit("PRI0001", order, 8))] for order in ("1", "2")])
    write(tmp_path / "eme" / "a.csv", REQUIRED_HEADERS[EMERGENCY], [])
    sheet = decode_lookup_sheet(listing(spark, [("ids.xlsx", bytearray(lookup_workbook()))]))
    paths = {COMMERCIAL: str(tmp_path / "com"), EMERGENCY: str(tmp_path / "eme")}
    rows = unified_from_csv(spark, paths, sheet, str(tmp_path / "out")).collect()
    assert [(r.order_no, r.response_min, r.crew_orders_day) for r in sorted(rows)] == [(1, 10, 2), (2, 10, 2)]
