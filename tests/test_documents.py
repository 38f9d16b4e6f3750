"""Copies and personal data in documents, against plain Python."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest
from strata.plans import documents


def sequences(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def near_pairs(texts):
    """All pairs of ids whose three-word sequences have a Jaccard similarity of a half, by shared sequences."""
    sets = {i: sequences(t) for i, t in texts.items() if t is not None}
    holders, shared = defaultdict(list), defaultdict(int)
    for i, s in sets.items():
        for part in s:
            holders[part].append(i)
    for ids in holders.values():
        for n, a in enumerate(ids):
            for b in ids[n + 1:]:
                shared[a, b] += 1
    return {p for p, n in shared.items() if n >= 0.5 * (len(sets[p[0]]) + len(sets[p[1]]) - n)}


def linked(ids, pairs):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_groups_are_those_of_true_copies(spark, request, tables):
    base = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in documents.dedupe_documents(spark, base).collect()}
    near, same = near_pairs(texts), defaultdict(list)
    for i, t in texts.items():
        same[t if t is not None else i].append(i)
    exact = {(ids[0], i) for ids in same.values() for i in ids[1:]}
    true = linked(texts, near | exact)
    assert found.keys() == texts.keys()
    assert sum(found[a].group_id == found[b].group_id for a, b in near) >= 0.95 * len(near) > 0
    assert all(found[a].group_id == found[b].group_id for a, b in exact)
    for i, r in found.items():
        assert true[i] == true[r.group_id] and r.group_id <= i  # never joined without a link
        assert r.copy == ("kept" if r.group_id == i else "exact" if texts[i] == texts[r.group_id] else "near")


def test_a_large_group_of_near_copies_stays_whole(spark):
    base = "the quick brown fox jumps over the lazy dog near the old mill while seven herons look on in silence".split()
    rows = [(i, " ".join(base[:i % 19] + [f"w{i}"] + base[i % 19:])) for i in range(400)]
    rows += [(1000, None), (1001, None), (1002, "..."), (1003, "..."), (1004, "!"), (1005, "Two words"), (1006, "two, WORDS")]
    found = {r.doc_id: (r.group_id, r.copy) for r in documents.group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[i][0] for i in range(400)} == {0}
    assert [found[i] for i in range(1000, 1007)] == [(1000, "kept"), (1001, "kept"), (1002, "kept"), (1002, "exact"), (1004, "kept"),
                                                     (1005, "kept"), (1005, "near")]


# All secrets, addresses and numbers are made up for the test.
SCRUBBED = [
    ('set token = "abcd1234EF" now', 'set token = "[SECRET]" now', 1, 0, 0),
    ("API_KEY:abcdefgh,password=short", "API_KEY:[SECRET]", 1, 0, 0),
    ("mytoken=abcdefghij my_token=abcdefghij", "mytoken=abcdefghij my_token=[SECRET]", 1, 0, 0),
    ("secret : \n 0412345678", "secret : \n [SECRET]", 1, 0, 0),
    ("password=short1", "password=short1", 0, 0, 0),
    ("write to a.b+c@mail-1.example.org.", "write to [EMAIL].", 0, 1, 0),
    ("a@b.com_x@y.org a@b.c1 a@b x@y.comé @y.com", "[EMAIL][EMAIL] a@b.c1 a@b [EMAIL] @y.com", 0, 3, 0),
    ("a@b.com.x1 a@b.com9", "[EMAIL].x1 a@b.com9", 0, 1, 0),
    ("call +1 (555) 010-9999 or (03) 9123 4567", "call [PHONE] or ([PHONE]", 0, 0, 2),
    ("0412345678 04123456789 x0412345678 1.0412345678 0412345678.5 0412345678.", "[PHONE] 04123456789 x0412345678 1.0412345678 0412345678.5 [PHONE].", 0, 0, 2),
    ("+1234567 +12345678 +1234567890123456 +12345678   9", "+1234567 [PHONE] +1234567890123456 [PHONE]   9", 0, 0, 2),
    ("0412345678@x.org", "[EMAIL]", 0, 1, 0),
    ("", "", 0, 0, 0), (None, None, 0, 0, 0), ("x" * 50_000, "x" * 50_000, 0, 0, 0),
]


def test_every_kind_of_personal_data_is_masked(spark):
    rows = [(i, r[0]) for i, r in enumerate(SCRUBBED)]
    found = documents.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == [r[1:] for r in SCRUBBED]


def test_texts_without_personal_data_stay_as_they_are(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = documents.scrub_personal_data(spark, sf001).collect()
    assert len(found) == len(texts) and any(r.secrets for r in found) and any(r.emails for r in found) and any(r.phones for r in found)
    assert all(r.text == texts[r.doc_id] for r in found if not r.secrets + r.emails + r.phones)
