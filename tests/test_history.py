"""History jobs against DuckDB SQL and a plain-Python replay."""

from collections import Counter, defaultdict

import pytest

from oracle import assert_same, duck
from strata.plans import history


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(history.admission_funnel, history.ADMISSION_FUNNEL_SQL), (history.census_load, history.CENSUS_LOAD_SQL),
                                      (history.export_partitioned_history, history.EXPORT_PARTITIONED_HISTORY_SQL)])
def test_matches_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same(job(spark, base), duck(base), sql)


def test_later_exports_add_to_the_years_of_earlier_ones(spark, sf0001, tmp_path):
    path = str(tmp_path / "out")
    first = history.export_partitioned_history(spark, sf0001, path)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "out").rglob("*.parquet")}
    rows = Counter(map(tuple, first.collect()))
    later = first.where("history_id % 7 = 0").drop("year")
    again = history.export_by_year(later, path)
    assert Counter(map(tuple, again.collect())) == Counter(r for r in rows.elements() if r[0] % 7 == 0)
    assert Counter(map(tuple, first.collect())) == rows
    assert all(f.stat().st_mtime_ns == t for f, t in files.items())
    year = max(r[-1] for r in rows)
    for f in files:  # other years' files are not opened
        if f"year={year}/" not in str(f):
            f.write_text("a read of one year that opens this file fails")
    assert Counter(map(tuple, first.where(f"year = {year}").collect())) == Counter(r for r in rows.elements() if r[-1] == year)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_versions_equal_a_replay(spark, request, tables):
    base = request.getfixturevalue(tables)
    person = spark.read.parquet(f"{base}/person.parquet")
    rest = [c for c in person.columns if c not in ("student_id", "updated_at")]
    students = defaultdict(dict)
    for r in person.collect():
        students[r.student_id][r.updated_at] = tuple(r[c] for c in rest)
    want = []
    for student, stamped in students.items():
        kept = []
        for stamp, row in sorted(stamped.items()):
            if not kept or kept[-1][1] != row:
                changed = [c for c, a, b in zip(rest, kept[-1][1], row) if a != b] if kept else []
                kept.append((stamp, row, changed))
        for n, (stamp, row, changed) in enumerate(kept):
            want.append((student, n + 1, stamp, kept[n + 1][0] if n + 1 < len(kept) else None, changed, *row))
    found = history.student_version_history(spark, base)
    assert found.columns == ["student_id", "version_no", "valid_from", "valid_to", "changed", *rest]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
