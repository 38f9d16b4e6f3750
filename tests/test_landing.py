"""Landing-zone and training-set jobs against plain-Python versions over
the same files."""

import hashlib
import json

import numpy as np
import pandas as pd
import pytest
from strata.plans import training


def _strict(text):
    def no_constant(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=no_constant)


def py_verdicts(files):
    out = []
    for path, content in files:
        try:
            doc = _strict((content or "").strip())
        except ValueError:
            out.append((path, False, None))
            continue
        if isinstance(doc, dict):
            out.append((path, True, 1))
        elif isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
            out.append((path, True, len(doc)))
        else:
            out.append((path, False, None))
    return sorted(out)


def _json_files(spark, base):
    rows = spark.read.parquet(f"{base}/landing_files.parquet").filter("format = 'json'").select("path", "content")
    return [(r["path"], r["content"]) for r in rows.collect()]


def py_split(spark, base, job="lesion-seg"):
    rows = spark.read.parquet(f"{base}/landing_files.parquet").filter("format = 'jsonl'").select("content").collect()
    seen = set()
    for r in rows:
        for line in (r["content"] or "").split("\n"):
            try:
                rec = json.loads(line)
            except ValueError:
                continue
            if not isinstance(rec, dict):
                continue
            label = rec.get(f"{job}-ref")
            meta = rec.get(f"{job}-ref-metadata")
            ann = meta.get("human-annotated") if isinstance(meta, dict) else None
            if label is None or rec.get("source-ref") is None:
                continue
            seen.add((rec["source-ref"], json.dumps(label, sort_keys=True), json.dumps(ann)))
    refs = sorted((hashlib.md5(("0:" + s).encode()).hexdigest(), s) for s, _, _ in seen)
    n_train = round(len(refs) * 0.8)
    return sorted((s, "train" if i < n_train else "validation") for i, (_, s) in enumerate(refs))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exact_split(spark, request, which):
    base = request.getfixturevalue(which)
    got = sorted(map(tuple, training.train_validation_split(spark, base).select("source_ref", "split").collect()))
    assert got == py_split(spark, base)
    again = sorted(map(tuple, training.train_validation_split(spark, base).repartition(3)
                       .select("source_ref", "split").collect()))
    assert again == got
