"""Results of the registered jobs over whole tables: digests, license places, the pipeline's stages, empty tables."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from studyflow.llm import (additive, bpe, extraction, infill, language, licenses, neardup, neighbours, packing, quality, repeats,
                           turntrie, warc)
from studyflow.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def test_token_digests(spark, odd_dir, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.vocabulary(ranks).ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        want[i] = (len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
    found = bpe.token_digests(spark, odd_dir).collect()
    assert len(found) == len(texts) and {r.doc_id: tuple(r)[1:] for r in found} == want


def test_packed_digests(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ends = dict.fromkeys(texts, 0)
    for r in sorted(packing.packed_documents(spark, odd_dir).collect(), key=lambda r: (r.doc_id, r.piece)):
        if r.piece == 0:
            ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r.start == ends[r.doc_id]
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        assert r.piece == 0 or r.length == 1024 or ends[r.doc_id] == len(ids)
    assert min(ends.values()) > 0


def test_kept_digests(spark, odd_dir, texts):
    words = {i: WORD.findall(texts[i] or "") for i in sorted(texts)}
    first = {}
    for i, w in words.items():
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a:a + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {a + k for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < i for k in range(13)}
        want[i] = (len(w), len(gone), sha256(" ".join(x for k, x in enumerate(w) if k not in gone)))
    found = repeats.unrepeated_documents(spark, odd_dir).collect()
    assert len(found) == len(texts) and {r.doc_id: tuple(r)[1:4] for r in found} == want


def test_license_places_of_all_documents(spark, odd_dir, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in licenses.document_licenses(spark, odd_dir).collect():
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(a, label) for a in range(len(words)) for phrase, label in phrases.items() if tuple(words[a:a + len(phrase)]) == phrase]
        starts, base = [a for a, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_best_labels_among_all():
    rng = np.random.default_rng(8)
    for blocks in range(1, 9):
        model = extraction.ChainModel(rng.normal(size=(5, 2)), rng.normal(size=(2, 2)) * 2)
        rows = rng.normal(size=(blocks, 5))
        scores = rows @ model.weights

        def total(labels):
            return sum(scores[t, x] for t, x in enumerate(labels)) + sum(model.moves[x, y] for x, y in itertools.pairwise(labels))

        assert tuple(model.labels(rows)) == max(itertools.product((0, 1), repeat=blocks), key=total)


def test_each_stage_of_the_pipeline(spark, small_dir):
    """What every stage keeps is what its rule says, judged on that stage's own input."""
    docs, kept = spark.read.parquet(f"{small_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, small_dir), "stage")
        if name != "packing":
            assert docs.columns == columns
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert all(set(b) <= set(a) for a, b in itertools.pairwise(kept.values()))
    assert all(len(WORD.findall(text)) >= 50 for text in kept["quality rules"].values())

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))}

    known, left = {i: shingles(t) for i, t in kept["language"].items()}, set(kept["near duplicates"])
    group = {i: i for i in known}
    for a, b in itertools.combinations(sorted(known), 2):
        if group[a] != group[b] and 100 * len(known[a] & known[b]) >= 80 * len(known[a] | known[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert left == set(group.values()) and len(left) < len(known)
    seen = set()
    for i, text in sorted(kept["near duplicates"].items()):
        words = WORD.findall(text)
        windows = [tuple(words[a:a + 13]) for a in range(len(words) - 12)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(13)}
        want = " ".join(w for k, w in enumerate(words) if k not in gone) if gone else text
        assert kept["repeated passages"].get(i, "") == want
        seen.update(windows)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = {}
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id, r.piece)):
        packed.setdefault(r.doc_id, []).extend(r.ids)
    assert packed == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in kept["repeated passages"].items()}


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings", "conversations"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    bpe.token_digests, repeats.unrepeated_documents, quality.judged_documents, licenses.document_licenses, language.document_languages,
    packing.packed_documents, neighbours.embedding_neighbours, neardup.document_groups, extraction.page_texts, warc.archived_pages,
    infill.infilled_documents, additive.scored_documents, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_no_conversations_leave_the_root_at_most(spark, empty_dir):
    assert turntrie.conversation_prefixes(spark, empty_dir).where("depth > 0").count() == 0
