"""Parsing whole JSON documents held in a text column.

A landing file holds one JSON object or an array of objects. Python's
``json`` keeps the distinction between ``1`` and ``1.0`` that the kind
profile needs (Spark's variant parser folds ``1.0`` into an integer), so
parsing is one pandas UDF over slices of bounded length; everything after it
(exploding records, profiling kinds, typing columns) is ordinary Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from strata.functions.slices import bounded_slices

# One parsed file: whether it is valid and, if so, its records. Each record
# carries its JSON text and every member of every nested object as
# (path, JSON text of the value); arrays are not entered.
PARSED_FILE_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("record_no", T.IntegerType()),
        T.StructField("record_json", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("path", T.ArrayType(T.StringType())),
            T.StructField("text", T.StringType()),
        ]))),
    ]))),
])


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _members(obj: dict, prefix: list[str], out: list[dict]) -> None:
    for key, value in obj.items():
        path = prefix + [key]
        out.append({"path": path, "text": json.dumps(value, ensure_ascii=False, separators=(",", ":"))})
        if isinstance(value, dict):
            _members(value, path, out)


def parse_document(text: str | None) -> dict:
    """Verdict and records of one document (an object or array of objects)."""
    if text is None:
        return {"valid": False, "records": None}
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return {"valid": False, "records": None}
    if isinstance(value, dict):
        items = [value]
    elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
        items = value
    else:
        return {"valid": False, "records": None}
    records = []
    for i, rec in enumerate(items, start=1):
        fields: list[dict] = []
        _members(rec, [], fields)
        records.append({"record_no": i,
                        "record_json": json.dumps(rec, ensure_ascii=False, separators=(",", ":")),
                        "fields": fields})
    return {"valid": True, "records": records}


@pandas_udf(PARSED_FILE_TYPE)
def _parse_documents(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        for start, end in bounded_slices(len(t or "") for t in texts):
            parsed = [parse_document(t) for t in texts.iloc[start:end]]
            yield pd.DataFrame({"valid": [p["valid"] for p in parsed], "records": [p["records"] for p in parsed]})


# Marked nondeterministic only so that Catalyst does not copy the parse
# into the filters pushed below it (the validity test and the explode's
# not-empty test), which would parse every document three times.
_parse_once = _parse_documents.asNondeterministic()


def parse_json_document(text: Column | str) -> Column:
    """``struct<valid, records>`` for a column of whole JSON documents."""
    return _parse_once(F.col(text) if isinstance(text, str) else text)


def json_kind(text: Column) -> Column:
    """Kind of a JSON value from its text: null, boolean, integer,
    fractional (a fraction or an exponent), string, object or array."""
    first = F.substring(text, 1, 1)
    return (F.when(text == "null", F.lit("null"))
            .when(text.isin("true", "false"), F.lit("boolean"))
            .when(first == '"', F.lit("string"))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(text.rlike(r"[.eE]"), F.lit("fractional"))
            .otherwise(F.lit("integer")))


def resolved_type(kinds: Column) -> Column:
    """The column type a set of non-null kinds resolves to."""
    n = F.size(kinds)

    def only(kind: str) -> Column:
        return (n == 1) & F.array_contains(kinds, kind)

    numeric = F.forall(kinds, lambda k: k.isin("integer", "fractional"))
    return (F.when(n == 0, F.lit("null"))
            .when(only("integer"), F.lit("bigint"))
            .when(numeric, F.lit("double"))
            .when(only("object"), F.lit("struct"))
            .when(only("array"), F.lit("array"))
            .when(only("boolean"), F.lit("boolean"))
            .otherwise(F.lit("string")))
