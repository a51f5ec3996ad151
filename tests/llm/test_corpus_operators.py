"""Duplicates, repeats, packing, neighbours, pages and archives against brute force."""

import base64
import hashlib
import os
import random
import tempfile
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studyflow.llm import extraction, markup, neardup, neighbours, packing, repeats, warc


def copied_texts():
    """Made up: random texts, exact and edited copies, and a passage that many share."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(rng.randint(0, 90))) for _ in range(60)]
    passage = " ".join(f"p{i}" for i in range(30))
    for base in texts[:25]:
        words = base.split()
        for _ in range(rng.randint(0, 4)):
            edited = list(words)
            if edited:
                edited[rng.randrange(len(edited))] = "new"
            texts.append(" ".join(edited))
    texts += [f"{passage} {t}" for t in texts[30:45]] + [None, "", "one", "ONE", "one", " \n"]
    rng.shuffle(texts)
    return texts


def test_near_duplicates(make_docs):
    texts = copied_texts()
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in neardup.near_duplicates(make_docs(texts), width=2).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = neardup.drop_near_duplicates(make_docs(texts).union(make_docs(texts)), width=2)
    with_words = [r.doc_id for r in kept.collect() if (r.text or "").split()]
    assert sorted(with_words) == sorted({g for g, s in zip(group, sets) if s})


def test_repeated_passages(make_docs):
    texts = copied_texts()
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a:a + 13]), i)
    want = {}
    for i, w in enumerate(words):
        gone = {a + k for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < i for k in range(13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = repeats.remove_repeats(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    assert repeats.remove_repeats(make_docs(texts).limit(0)).count() == 0


def test_texts_of_one_id_share_passages_apart(make_docs):
    passage = " ".join(f"p{i}" for i in range(20))
    other = " ".join(f"q{i}" for i in range(20))
    docs = make_docs([passage, f"{passage} end", other]).withColumn("doc_id", F.least("doc_id", F.lit(1)).cast("long"))
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in found) == [(0, 0, passage), (1, 0, other), (1, 20, "end")]


def test_packing(make_docs):
    space = " \n" * 600_000
    texts = ["word " * 3000, None, "", f"one{space} two{space}\tthree", space, *copied_texts()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    rows = packing.pack_documents(make_docs(texts), keep_ids=True).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == want
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert ends[-1] <= 1024 and [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
    assert len(sequences) <= -(-sum(map(len, want.values())) // 1024) + 1


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 40 + [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [], [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    usable = np.array(vectors[:340])
    found = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    want = {}
    for q in range(0, 340, 20):
        scores = np.round(usable @ usable[q], 9)
        order = [int(i) for i in np.lexsort((np.arange(340), -scores)) if i != q]
        want[q] = dict(enumerate(order[:5], 1))
    assert found == want


def test_neighbours_of_each_length(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7, raising=False)
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=(1, 3, 4)[i % 3]).tolist() for i in range(60)] + [[None] * 9, [1.0, None, 2.0, 3.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") >= 0, k=4).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    want = {}
    for q in range(60):
        alike = [i for i in range(q % 3, 60, 3) if i != q]
        want[q] = dict(enumerate(sorted(alike, key=lambda i: -np.dot(vectors[i], vectors[q]))[:4], 1))
    assert found == want


def test_neighbour_ties_go_to_smaller_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WINDOW_ROWS", 8)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)
    vectors = [(i, [1.0, float(i * 37 % 101)]) for i in range(100)] + [(100, [1.0, 0.0])]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") == 100, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]


def test_many_queries_take_little_memory():
    rng = np.random.default_rng(6)
    rows, queries = rng.normal(size=(8192, 4)), rng.normal(size=(4000, 4))
    tracemalloc.start()
    found = neighbours.nearest(queries, rows, np.arange(len(rows)), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(queries) and peak < 100e6


def test_hilbert_neighbours_touch():
    cells = np.array([[i, j] for i in range(16) for j in range(16)])
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 4))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_archives_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to mislead the reader
    payloads = ["", inner * 3, "WARC/1.1\r\n", f"é{inner}ü", None, inner, "WARC/1.1\r\nContent-Length: 5000\r\n\r\n", inner]
    path = tempfile.mkdtemp() + "/archives"
    pages = spark.createDataFrame([(i, None if i else "u\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), path)
    found = sorted(bytes(r.payload).decode() for r in warc.read_archives(spark, path).collect())
    assert found == sorted(p if p and i != 7 else "" for i, p in enumerate(payloads))


def test_archives_that_try_to_mislead(spark, tmp_path):
    """Made-up pages: false records that point at themselves or back, and urls that look like headers."""
    def false_record(length):
        return f"WARC/1.1\r\nContent-Length: {length}\r\n\r\n"

    rows = [(0, "u\u2028Content-Length: 0", "first"), (1, "u\r\nContent-Length: 0\r\n\r\n", f"a{false_record(-37)}b"),
            (2, "u", false_record(-100) * 3), (3, "u\u0085Content-Length: 1", false_record("9" * 30)), (4, None, false_record(""))]
    rows += [(i, "u", f"{false_record(i * 7)} {i}") for i in range(5, 400)] + [(400, "u", "first"), (401, "u", None), (402, "u", "")]
    for files in (1, 7):
        warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(files), f"{tmp_path}/{files}")
        found = {}
        for r in warc.read_archives(spark, f"{tmp_path}/{files}").collect():
            page = int(r.headers.split("<urn:page:")[1].split(">")[0])
            assert page not in found
            found[page] = bytes(r.payload).decode()
        assert found == {i: "" if i in (400, 402) else html or "" for i, _, html in rows}


def test_archived_pages_by_hashlib(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = warc.archived_pages(spark, odd).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        payload = pages[r.page_id]
        digest, origin = base64.b32encode(hashlib.sha1(payload).digest()).decode(), first[payload]
        want = (len(payload), digest, *(("response", None) if origin == r.page_id else ("revisit", origin)))
        assert tuple(r)[1:] == want
    spark.read.parquet(f"{odd}/pages.parquet").limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).collect() == []


def test_head_without_end_and_formulas():
    def texts(page):
        return [block.text for block in markup.text_blocks(page)]

    assert texts("<html><head><meta charset=utf-8><title>t</title><style>p {}</style>\n<p>One<p>Two") == ["One", "Two"]
    assert texts("<head><title>t</title>Bare <b>text</b>") == ["Bare text"]
    assert texts("<head><link href=x><div>One</div><title>t</title>") == ["One"]
    assert texts("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.") == ["So x=2 holds."]


def test_main_text():
    model = extraction.default_model()
    held_out = [extraction.labelled_chain(p) for p in extraction.training_pages(100, seed=77)]
    assert np.mean(np.concatenate([model.labels(rows) == labels for rows, labels in held_out])) > 0.99
    page = ('<html><head><title>t</title><script>var a="<p>";</script></head><body><nav><li><a href=x>Home</a></nav><div class="ad">Buy now.</div>'
            "<article><h1>Head</h1><p><b>One &amp;\n two<br><p>Three.</p></article><footer>&copy; me")
    assert extraction.main_text(page, model) == "Head\nOne & two\nThree."
    assert [extraction.main_text(p, model) for p in (None, "", "<!-- x", "<script>x")] == [""] * 4
