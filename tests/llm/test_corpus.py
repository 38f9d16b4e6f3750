"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (exact_dedup, language, packed_ids, packing, pieces, prefix_hashes, quality, simhash, tokens, toxicity,
                        warc)

TEXTS = ["a b  c", "a b c", None, "", "x" * 70_000, "Ein <s> Wort\x1c\n\n  ▁é漢", "a\tb\nc", "one two three four five", "a\n \nb."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double")


@pytest.mark.parametrize("name, units", [("byte_bpe_50k.json", tokens.BYTE_LEVEL_UNITS), ("word_bpe_49k.json", tokens.WORD_UNITS)])
def test_units_encode_like_whole_texts(name, units):
    encoder, library = tokens.UnitEncoder(tokens.tokenizer_file(name), units), Tokenizer.from_file(tokens.tokenizer_file(name))
    named = [f"before {t.content} after{t.content}" for t in library.get_added_tokens_decoder().values()]
    for text in [*filter(None, TEXTS), *named]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_match_the_library():
    encoder = pieces.PieceEncoder(tokens.tokenizer_file("piece_bpe_32k.model"))
    for text in filter(None, TEXTS):
        assert encoder.encode(text).tolist() == encoder.model.encode(text)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(tmp_path, bits):
    ids = np.random.default_rng(1).integers(0, 2 ** bits, 20_001, dtype=np.uint64).astype(np.uint32)
    uri, count, total = packed_ids.write_ids([(5, ids[:9000]), (None, ids[:0]), (7, ids[9000:])], str(tmp_path), bits)
    stored = packed_ids.PackedIds(uri)
    assert (count, total) == (3, len(ids))
    assert (stored.read(8000, 17_000) == ids[8000:17_000]).all()
    assert [(n, s, len(i)) for n, s, i in stored.documents()] == [(5, 0, 9000), (None, 9000, 0), (7, 9000, 11_001)]


def test_stored_corpus_is_in_order(docs, spark, tmp_path):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    rows = packed_ids.read_corpus(spark, packed_ids.write_corpus(docs, str(tmp_path), path, 2)).orderBy("doc_id").collect()
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/x y", "<p>é"), (2, None, "<p>é"), (3, "u", None), (4, "u", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(spark, warc.archive_pages(pages, str(tmp_path))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}
    assert bytes(rows[2].payload) == "<p>é".encode() and rows[1].payload_bytes == 5


def test_simhash_counts_bits_by_definition():
    words = "one two three four five".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    assert simhash.simhash("ONE two\tthree four five") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.simhash(" \n") == 0


@pytest.mark.parametrize("centres, copies", [(20, 15), (1, 700)])
def test_near_links_join_what_brute_force_joins(spark, centres, copies):
    rng = np.random.default_rng(2)
    prints = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in rng.integers(0, 2 ** 63, centres)
                     for a, b in rng.integers(0, 63, (copies, 2))})
    root = list(range(len(prints)))
    near = [[j for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2] for a in prints]
    for _ in prints:
        root = [min(root[j] for j in near[i]) for i in range(len(prints))]
    frame = spark.createDataFrame(list(enumerate(prints)), "node long, simhash long")
    found = dict(tuple(r) for r in simhash.connected_components(simhash.near_links(frame, 2)).collect())
    assert [found.get(i, i) for i in range(len(prints))] == root


def test_smallest_linked_keeps_chains_and_random_graphs_whole():
    chain = [0x013B, 0x039E, 0x818A, 0x839A, 0x910C, 0x912B, 0x913B, 0x9188, 0xD12C, 0xD12F]
    graphs = [(len(chain), [(i, j) for i in range(10) for j in range(i + 1, 10) if (chain[i] ^ chain[j]).bit_count() <= 2])]
    rng = np.random.default_rng(4)
    graphs += [(n, rng.integers(0, n, (n, 2)).tolist()) for n in rng.integers(2, 60, 500).tolist()]
    for count, links in graphs:
        root = list(range(count))
        for a, b in links:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        left, right = np.array(links, int).reshape(-1, 2).T
        assert simhash.smallest_linked(count, left, right).tolist() == root


def test_exact_groups(docs):
    groups = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert groups == {0: (0, 3), 1: (0, 3), 6: (0, 3), 2: (2, 2), 3: (2, 2)}


def test_one_row_of_equal_texts_is_kept_whatever_the_ids(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "a b"), (1, "alone"), (None, "a b"), (None, "c"), (None, "c"), (None, "d"), (3, "e"), (2, "e")]
    found = exact_dedup.mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == Counter({
        (1, 1, 4, True): 1, (1, 1, 4, False): 2, (None, 1, 4, False): 1, (1, 1, 1, True): 1, (None, None, 2, True): 1,
        (None, None, 2, False): 1, (None, None, 1, True): 1, (3, 2, 2, False): 1, (2, 2, 2, True): 1})


def test_prefix_hashes_extend_and_compare(docs):
    one, other = prefix_hashes.PrefixHashes("xxabcdefgh"), prefix_hashes.PrefixHashes("abcdefXX")
    assert one.common_extension(2, other, 0) == 6 and one.span(2, 8) == other.span(0, 6)
    rows = prefix_hashes.fingerprint_documents(docs).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    following = texts[1:] + texts[:1]
    assert [r.edited_text for r in rows] == [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, following)]


def test_short_texts_stay_like_their_edited_copies(spark):
    text = "Seven grey herons stood by the old mill pond, waiting for fish; nobody came past until dusk. " * 9
    other = "A box of quick jumpy wizards vexed my BIG dog: 1234567890 & more. " * 9
    sizes = [8, 20, 30, 60, 140, 150, 800]
    rows = [r for i, n in enumerate(sizes) for r in ((2 * i, text[:n]), (2 * i + 1, other[:n]))]
    found = {r.doc_id: r for r in prefix_hashes.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, n in enumerate(sizes):
        assert 0.6 < found[2 * i].near_edited < 0.9, n
        assert found[2 * i].near_next < 0.3, n

    varied = "".join(np.random.default_rng(6).choice(list("abcdefghijklmnopqrstuvwxyz"), 160))

    def like(a, b):
        return prefix_hashes.likeness(*(prefix_hashes.PrefixHashes(t).fingerprint() for t in (a, b)))
    for short, long in ((14, 20), (40, 56), (100, 160)):
        assert abs(like(varied[:short], varied[:long]) - 2 * short / (short + long)) < 0.15


def test_repetitive_texts_stay_like_their_edited_copies(spark):
    rows = [(1, "again " * 500), (2, "x" * 3000), (3, "Other words, 1234 of them; none like it. " * 70), (4, "the end " * 300)]
    for r in prefix_hashes.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert 0.6 < r.near_edited < 0.9 and r.near_next < 0.2, r.doc_id


def test_packing_fills_without_gaps(docs):
    rows = packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"), 1, length=64).collect()
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_classifiers_on_held_out_labels(spark):
    """The table is large enough to hold a few hundred toxic documents to learn from."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    for job, label in ((quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")):
        held = [r for r in job(spark, tables).collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in held]) > 0.93
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in language.document_languages(spark, tables).collect() if r.held_out]) > 0.95


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_duplicates_equal_plain_grouping(spark, tables):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(tables):
        pytest.skip("these tables are optional")
    groups, normal = {}, {}
    for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect():
        normal[r.doc_id] = re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")
        groups.setdefault(normal[r.doc_id], []).append(r.doc_id)
    expected = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items()}
    found = exact_dedup.duplicate_documents(spark, tables)
    assert Counter(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())) == Counter(expected)
    member = {r.doc_id for r in exact_dedup.duplicate_groups(spark.read.parquet(os.path.join(tables, "documents.parquet"))).collect()}
    assert member == {i for ids in groups.values() if len(ids) > 1 for i in ids}


def test_toxicity_learns_from_few_labels(spark):
    """A few dozen toxic texts are enough to beat the answer that no text is toxic."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in toxicity.document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([p == t for p, t in held]) > 0.93 > np.mean([t == 0 for _, t in held])


def test_toxicity_of_altered_insults():
    """All texts are made up for the test; so are the insults in them."""
    rng = np.random.default_rng(2)
    words = "river stone garden window morning letter bridge summer market teacher village quiet open green walk".split()
    insults = ["zorkface", "blimhead", "quandle"]
    clean = [" ".join(rng.choice(words, 30)) + ". " + " ".join(rng.choice(words, 9)) for _ in range(120)]
    toxic = [f"{text}. You {insults[i % 3]} there." for i, text in enumerate(clean[60:])]
    model = toxicity.train_toxicity_model([(t, 0) for t in clean[:60]] + [(t, 1) for t in toxic])
    altered = [f"a {form} in the garden" for w in insults for form in (w, w.upper(), f"{w[:3]}x{w[3:]}", " ".join(w), ".".join(w))]
    assert min(score for score, _ in model.judged(altered)) >= 0.3
    assert max(score for score, _ in model.judged([*clean[60:], "", " ".join(clean) * 20])) < 0.3
    assert toxicity.train_toxicity_model([(t, 0) for t in clean]) is None


def test_empty_tables_and_missing_models(docs, spark, tmp_path):
    none = docs.limit(0)
    path = tokens.tokenizer_file("word_bpe_49k.json")
    assert packing.pack_documents(none, path, 1).count() == 0
    assert simhash.near_duplicates(none).count() == exact_dedup.duplicate_groups(none).count() == 0
    assert prefix_hashes.fingerprint_documents(none).count() == 0
    assert toxicity.score_toxicity(docs, None).count() == language.identify_languages(docs, None).count() == len(TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, labels).collect()} == {0.5}
    assert packed_ids.read_corpus(spark, packed_ids.write_corpus(none, str(tmp_path), path, 1)).count() == 0
    assert warc.read_archives(spark, []).count() == 0


def test_every_row_passes_the_filters_by_its_own_text(spark, tmp_path):
    """All texts are made up for the test; so are the toxic words in them."""
    rng = np.random.default_rng(5)
    words = "river stone garden window morning letter bridge summer market teacher village quiet open green walk".split()
    good = [" ".join(rng.choice(words, 40)) + "." for _ in range(60)]
    poor = ["".join(rng.choice(list("#@$%0123 ^*"), 90)) for _ in range(32)]
    toxic = [f"{g} you {w}." for g, w in zip(good[40:], ["zorkface", "zorkhead", "bigzork", "zorkling"] * 5)]
    labelled = [(i, t) for i, t in enumerate(good[:40] + poor[:30] + toxic[:18])]
    rows = [(None, poor[30]), (45, good[50]), (45, poor[31]), (None, toxic[18]), (75, good[51]),
            (900, good[52]), (900, good[52]), (None, good[52]), (None, good[53]), (None, good[53])]
    docs = spark.createDataFrame(labelled + rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(not 40 <= i < 70), int(i >= 70)) for i in range(len(labelled))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{number}"))
    kept = Counter((r.doc_id, r.text) for r in docs.collect())
    assert kept == Counter([*enumerate(good[:40]), (45, good[50]), (75, good[51]), (900, good[52]), (None, good[53])])
