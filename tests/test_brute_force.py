"""Queries without reference SQL against plain-Python versions over the same tables.

The Python versions read the landed tables with DuckDB and parse with the csv and json
modules, row by row; they are slow and only meant for the small test scales.
"""

from __future__ import annotations

import csv
import json
import re

import duckdb
import pytest

from compare import same_rows
from yearpanel.plans import jobs

IDS = ["Country Name", "Country Code", "Indicator Name", "Indicator Code", "Continent"]
BOM = "\ufeff"
WHITE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
NUMBER = re.compile(r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$",
                    re.ASCII)
DIGITS = re.compile(r"[0-9]+")


def strip(s):
    return None if s is None else s.strip(WHITE)


def number(cell):
    if cell is None:
        return None
    s = strip(cell)
    return float(s) if NUMBER.match(s) else None


def split(line):
    return next(csv.reader([line]))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    files = {}
    for f, n, line in con.execute(
            f"SELECT file_id, line_no, line FROM '{folder}/csv_lines.parquet' ORDER BY 1, 2"
    ).fetchall():
        files.setdefault(f, []).append((n, line))
    docs = con.execute(f"SELECT file_id, body FROM '{folder}/json_docs.parquet'").fetchall()
    return folder, con, files, docs


def headers(files):
    for f, lines in files.items():
        raw = split(dict(lines)[1])
        names = [strip(r.removeprefix(BOM)) for r in raw]
        yield f, lines, raw, names


def test_normalize_headers(spark, landed):
    folder, _, files, _ = landed
    expected = []
    for f, _, raw, names in headers(files):
        for i, (r, n) in enumerate(zip(raw, names)):
            role = "id" if n in IDS else "year" if DIGITS.fullmatch(n) else "other"
            expected.append((f, i + 1, r, n, names.index(n) == i, role))
    assert same_rows(jobs.normalize_headers(spark, folder).collect(), expected)


def test_csv_header_audit(spark, landed):
    folder, _, files, _ = landed
    expected = []
    for f, lines, raw, names in headers(files):
        kept = [n for i, n in enumerate(names) if names.index(n) == i]
        years = [int(n) for n in kept if DIGITS.fullmatch(n)]
        expected.append((
            f, len(names), len(years), min(years, default=None), max(years, default=None),
            [i for i in IDS if i not in names], sorted({n for n in names if names.count(n) > 1}),
            sum(r.removeprefix(BOM) != n for r, n in zip(raw, names)),
            sorted(n for n in kept if n not in IDS and not DIGITS.fullmatch(n)),
            dict(lines)[1].startswith(BOM),
        ))
    assert same_rows(jobs.csv_header_audit(spark, folder).collect(), expected)


def test_csv_row_shape_audit(spark, landed):
    folder, _, files, _ = landed
    expected = []
    for f, lines, _, names in headers(files):
        data = [len(split(line)) for n, line in lines if n > 1 and line != ""]
        expected.append((f, len(names), len(data), sum(c < len(names) for c in data),
                         sum(c > len(names) for c in data),
                         sum(1 for n, line in lines if n > 1 and line == "")))
    assert same_rows(jobs.csv_row_shape_audit(spark, folder).collect(), expected)


def parse_document(body):
    try:
        v = json.loads(body, object_pairs_hook=lambda pairs: pairs)
    except ValueError:
        return "invalid_json", None
    if isinstance(v, list) and not (v and isinstance(v[0], tuple)):
        return "array", v
    if isinstance(v, list) and isinstance(dict(v).get("data"), list):
        return "envelope", dict(v)["data"]
    return "other_shape", None


def first_keys(record):
    out = {}
    for k, v in record:
        out.setdefault(strip(k), v)
    return out


def test_json_doc_validation(spark, landed):
    folder, _, _, docs = landed
    expected = []
    for f, body in docs:
        shape, recs = parse_document(body)
        if recs is None:
            expected.append((f, shape, None, [], False))
            continue
        keys = {k for r in recs for k in first_keys(r)}
        missing = [i for i in IDS if i not in keys]
        expected.append((f, shape, len(recs), missing, not missing))
    assert same_rows(jobs.json_doc_validation(spark, folder).collect(), expected)


def test_file_manifest_check(spark, landed):
    folder, con, files, docs = landed
    declared = dict(con.execute(
        f"SELECT file_id, declared_rows FROM '{folder}/source_files.parquet'").fetchall())
    wide = dict(con.execute(
        f"SELECT file_id, COUNT(DISTINCT row_no) FROM '{folder}/wide_rows.parquet' GROUP BY 1"
    ).fetchall())
    lines = {f: sum(1 for n, line in ls if n > 1 and line != "") for f, ls in files.items()}
    accepted = {}
    for f, body in docs:
        shape, recs = parse_document(body)
        ok = recs is not None and all(i in {k for r in recs for k in first_keys(r)} for i in IDS)
        accepted[f] = len(recs) if ok else None
    expected = []
    for f in set(declared) | set(wide) | set(lines) | set(accepted):
        actual = wide.get(f, lines.get(f, accepted.get(f)))
        has_data = f in wide or f in lines or f in accepted
        d = declared.get(f)
        status = ("not_in_manifest" if f not in declared else "no_data" if not has_data
                  else "undeclared" if d is None else "ok" if d == actual else "mismatch")
        expected.append((f, d, actual, status))
    assert same_rows(jobs.file_manifest_check(spark, folder).collect(), expected)
