"""Tokens, licenses, languages and quality statistics against plain Python versions."""

import collections
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from studyflow.llm import bpe, language, licenses, quality

# Made up: white space of all kinds, contractions, long runs, other scripts.
PARTS = [" ", "\n", "a", "B", "'s", "é", "日本", "12", "\t", "\xa0", "\r\n", "!!", "  ", "the", "🙂", "word", " word"]


def odd_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return [None, "", " ", "\n", "a" * 3000, " " * 2000 + "x", *texts, *texts[:5]]


def test_bpe_equals_library_and_round_trips(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = odd_texts()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.vocabulary(bpe.read_ranks(path)).ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(make_docs(texts), path), path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert bpe.encode(make_docs(texts).limit(0), path).count() == 0


def test_long_words():
    """Made-up runs of letters of every length around the limit, and one of a million."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    vocabulary = bpe.ByteBPE(ranks)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(9)
    texts = ["".join(rng.choice(letters) for _ in range(size)) for letters in ("a", "ab", "etaoin", "eéß日本語x")
             for size in (1023, 1024, 1025, 2048, 2049, 5000)] + [" " + "".join(rng.choices("etaoinshrdlu", k=1_000_000))]
    for text, ids in zip(texts, vocabulary.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = list(zip(words, words[1:], words[2:]))
    counts = collections.Counter(grams)
    covered = {i + k for i, gram in enumerate(grams) if counts[gram] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(covered))


def test_quality_statistics(make_docs):
    texts = [*odd_texts(), "a b c a b c d", "x x x x", "one line\n\none line\n \none line#"]
    rows = quality.text_statistics(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain_statistics(t) for i, t in enumerate(texts)}


def test_rules_are_learned_and_applied(make_docs):
    rng = random.Random(2)
    good = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(80)) for _ in range(60)]
    texts = [*good, *(t.replace(" ", " # ") for t in good), None]
    docs = make_docs(texts)
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    rules = quality.fit(docs, labels)
    kept = quality.keep_good(docs, rules)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert kept.columns == docs.columns
    assert quality.fit(docs, labels.limit(0)).rules == ()


@pytest.mark.parametrize("text, base, labels", [
    ("This is under the GNU General Public License, version 3 or later.", "gpl", "gpl,gpl-3-or-later"),
    ("All  RIGHTS reserved", "reserved", "proprietary,reserved"),
    ("Licensed under CC BY-NC 4.0.", "cc-by", "cc-by,cc-by-nc-4.0"),
    ("accby byacc general publicity", "", ""), (None, "", ""), ("", "", "")])
def test_license_labels(text, base, labels):
    assert licenses.scan_text(text)[4:6] == (base, labels)


def test_license_places(make_docs):
    row = licenses.scan(make_docs(["x cc by y. cc, by z cc by"])).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (9, 3, 1, 7)


def test_language_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
    model = language.fit(docs)
    odd = language.identify(docs.limit(3).withColumn("text", F.element_at(F.array(F.lit(None), F.lit("12 !"), F.lit("")), 2)), model)
    assert {(r.lang_pred, r.score, r.accepted) for r in odd.collect()} == {("und", 0.0, False)}


def test_no_language_known(make_docs):
    docs = make_docs(["One text", None, "12"]).withColumn("lang", F.lit(None).cast("string"))
    for labelled in (docs, docs.limit(0)):
        model = language.fit(labelled)
        assert [(r.lang_pred, r.score, r.accepted) for r in language.identify(docs, model).collect()] == [("und", 0.0, False)] * 3
        assert language.keep_known(docs, model).count() == 3


def test_unit_vectors_of_empty_text():
    assert not np.any(language.trigram_counts(None))


def test_short_names_need_a_license_word_or_version():
    """Made-up sentences."""
    assert licenses.scan_text("The EPL season and the AFL final, seen from an Apache helicopter")[5] == ""
    assert licenses.scan_text("Code under EPL 2.0")[5] == "epl-2.0"
    assert licenses.scan_text("The AFL license applies")[5] == "afl"
    assert "apache" in licenses.scan_text("licensed under the Apache license")[5]


@pytest.mark.parametrize("text, known", [("²½①", False), ("12 _ !", False), ("ª", True), ("中", True), ("x", True)])
def test_what_counts_as_a_letter(text, known):
    assert bool(language.LETTER.search(text)) == known


def test_dictionary_holds_no_long_units():
    """Made-up text without spaces: every line would be a unit of its own."""
    vocabulary = bpe.ByteBPE(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    texts = ["\n".join("x1-" * 30 + str(i * j) for i in range(20)) for j in range(20)]
    ids = vocabulary.encode(texts)
    assert [vocabulary.decode(i).decode() for i in ids] == texts
    assert max(map(len, vocabulary.units.known), default=0) <= vocabulary.units.LONGEST
