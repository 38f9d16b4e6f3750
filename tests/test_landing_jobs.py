"""Landing jobs against plain-Python versions over all stored files."""

import csv
import datetime as dt
import json
import re

import pytest
from strata.sources.files import stored_type_drift


def wifi_records(spark, base):
    """(path, record) of every wireless file that parses as an object or a list of objects."""
    for row in spark.read.parquet(f"{base}/landing_files.parquet").where("format = 'json'").collect():
        try:
            value = json.loads(row.content)
        except ValueError:
            continue
        records = value if isinstance(value, list) else [value]
        if all(isinstance(r, dict) for r in records):
            for record in records:
                yield row.path, record


def kind_of(value):
    return {str: "string", bool: "boolean", int: "integer", float: "fractional", dict: "object", list: "array"}.get(type(value))


def resolved(kinds):
    if kinds and kinds <= {"integer", "fractional"}:
        return "bigint" if kinds == {"integer"} else "double"
    if len(kinds) == 1:
        return "struct" if kinds == {"object"} else next(iter(kinds))
    return "string" if kinds else "null"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def declared_kind(values):
    kinds = {kind_of(v) for v in values}
    return "bigint" if kinds == {"integer"} else "double" if kinds <= {"integer", "fractional"} else "string"


def converts(value, target):
    if target == "string":
        return True
    if isinstance(value, (bool, dict, list)):
        return False
    if isinstance(value, str):
        pattern = r"[+-]?\d+" if target == "bigint" else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        return re.fullmatch(pattern, value.strip(" ")) is not None
    return target == "double" or float(value).is_integer()


def test_drift_of_stored_partitions_is_read_from_their_footers(spark, tmp_path):
    for n, schema in enumerate(["a long, b double, c string", "a string, b double", "a long, b long, other int"]):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{tmp_path}/day={n}")
    found = stored_type_drift(spark, str(tmp_path), {"a": "bigint", "b": "double", "c": "string"}).collect()
    assert sorted((r["key"].split("/")[0], *r[1:]) for r in found) == [("day=1", "a", "string", "bigint"), ("day=2", "b", "bigint", "double")]


def lead_lines(spark, base):
    """(path, modified_at, header line, header, line number, fields) of every data line."""
    for f in spark.read.parquet(f"{base}/landing_files.parquet").where("format = 'csv'").collect():
        lines = re.split(r"\r\n|\n", f.content)
        header = next(csv.reader([lines[0]]), [])
        for number, line in enumerate(lines[1:], 2):
            if line:
                yield f.path, f.modified_at, lines[0], header, number, next(csv.reader([line]))
