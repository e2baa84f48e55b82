"""Plain-Python statement of the CSV import rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import csv
import hashlib
import io
import unicodedata
import urllib.parse

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
XSD = "http://www.w3.org/2001/XMLSchema#"


def pct(text: str) -> str:
    return urllib.parse.quote(text, safe="-._~")


def q(text: str) -> str:
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == '"':
            out.append('\\"')
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\0":
            out.append("\\0")
        elif ch != " " and unicodedata.category(ch) in {"Mn", "Me", "Cc", "Cf", "Cs", "Co", "Cn", "Zl", "Zp", "Zs"}:
            out.append("\\u{%x}" % ord(ch))
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def sha1(parts) -> str:
    return hashlib.sha1("".join(parts).encode("utf-8")).hexdigest()


def parse(content: bytes):
    """(status, records) of one file."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", []
    if text.startswith("﻿"):
        text = text[1:]
    records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]
    if not records:
        return "empty", []
    if len({len(r) for r in records}) > 1:
        return "bad_arity", records
    return "imported", records


def file_parts(row):
    """status, names, data records, D, S of one csv_files row (a dict)."""
    status, records = parse(bytes(row["content"]))
    d = row["data_prefix"] if row["data_prefix"] is not None else "csv:///data/"
    s = row["schema_prefix"] if row["schema_prefix"] is not None else "csv:///schema#"
    if status != "imported":
        return status, None, [], d, s
    k = len(records[0])
    names = records[0] if row["header"] else [str(i) for i in range(k)]
    data = records[1:] if row["header"] else records
    return status, names, data, d, s


def description(row) -> set:
    status, names, _, d, s = file_parts(row)
    if status != "imported":
        return set()
    name, path = row["csv_name"], row["path"]
    f = d + "CSV_" + pct(name)
    out = {(path, f, RDF_TYPE, "node", s + "CSV"), (path, f, LABEL, "value", q(name) + "@en")}
    for i, c in enumerate(names):
        n = d + "ColumnObject_" + pct(name) + "_" + pct(c)
        out |= {
            (path, f, s + "csv_column", "node", n),
            (path, n, RDF_TYPE, "node", s + "Column"),
            (path, n, s + "csv_column_index", "value", f"{i}^^'{XSD}integer'"),
            (path, n, s + "csv_column_name", "value", q(c) + f"^^'{XSD}string'"),
        }
    return out


def row_nodes(row) -> set:
    status, names, data, d, s = file_parts(row)
    if status != "imported":
        return set()
    name, path = row["csv_name"], row["path"]
    f = d + "CSV_" + pct(name)
    y = s + "CSVRow_" + sha1([name, *sorted(names)])
    out = set()
    for fields in data:
        r = d + "CSVRow_" + sha1([name, *fields])
        out.add((path, r, RDF_TYPE, "node", y))
        out.add((path, f, s + "csv_row", "node", r))
        for c, v in zip(names, fields):
            out.add((path, r, s + pct(name) + "_column_" + pct(c), "value", q(v) + f"^^'{XSD}string'"))
    return out
