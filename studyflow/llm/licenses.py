"""License scans by ordered signature rules.

Each rule is a regular expression over a text's normalised words, tried only
where all its keywords occur. Overlapping detections are settled by priority:
one that lies within the span of another of equal or higher priority is
dropped, so "GPL 3 or later" suppresses "GPL".
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches, text_bytes
from studyflow.session import query
from studyflow.sources.tables import table_path

# Phrases always reported, whatever the rules find.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Names of versioned licenses (a pattern over lower-case words), their versions, and texts of which each needs one.
VERSIONED = {
    "gpl": ("(?:gnu )?(?:general public licen[cs]e|gpl)", "1 2 3", "general public|gpl"),
    "lgpl": ("(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)", "2 2.1 3", "general public|lgpl"),
    "agpl": ("(?:gnu )?(?:affero general public licen[cs]e|agpl)", "1 3", "affero|agpl"),
    "gfdl": ("(?:gnu )?(?:free documentation licen[cs]e|gfdl)", "1.1 1.2 1.3", "free documentation|gfdl"),
    "apache": ("apache(?: software)?(?: licen[cs]e)?", "1.0 1.1 2.0 2", "apache"),
    "mpl": ("(?:mozilla public licen[cs]e|mpl)", "1.0 1.1 2.0", "mozilla|mpl"),
    "epl": ("(?:eclipse public licen[cs]e|epl)", "1.0 2.0", "eclipse|epl"),
    "cddl": ("(?:common development and distribution licen[cs]e|cddl)", "1.0 1.1", "common development|cddl"),
    "eupl": ("(?:european union public licen[cs]e|eupl)", "1.0 1.1 1.2", "european union|eupl"),
    "osl": ("(?:open software licen[cs]e|osl)", "1.0 2.0 2.1 3.0", "open software|osl"),
    "afl": ("(?:academic free licen[cs]e|afl)", "1.1 1.2 2.0 2.1 3.0", "academic free|afl"),
    "artistic": ("artistic licen[cs]e", "1.0 2.0", "artistic"),
    "cecill": ("cecill(?: licen[cs]e)?", "1.0 2.0 2.1", "cecill"),
    "lppl": ("(?:latex project public licen[cs]e|lppl)", "1.0 1.1 1.2 1.3", "latex project|lppl"),
    "ofl": ("(?:sil )?open font licen[cs]e", "1.0 1.1", "open font"),
    "zpl": ("(?:zope public licen[cs]e|zpl)", "1.1 2.0 2.1", "zope|zpl"),
    "bsl": ("boost software licen[cs]e", "1.0", "boost"),
    "odbl": ("(?:open database licen[cs]e|odbl)", "1.0", "open database|odbl"),
}
VERSION_FORMS = {"": "", "-or-later": " or (?:(?:at your option )?any )?later", "-only": " only"}

# Parts of Creative Commons names, short and long.
CREATIVE_COMMONS = {
    "by": ("by", "attribution"),
    "by-sa": ("by sa", "attribution share ?alike"),
    "by-nc": ("by nc", "attribution non ?commercial"),
    "by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Names and characteristic sentences of licenses without versions.
NOTICES = {
    "mit": ("mit licen[cs]e", "licen[cs]ed under (?:the )?mit", "permission is hereby granted free of charge to any person"),
    "bsd": ("bsd licen[cs]e", "(?:new|simplified|modified|revised) bsd"),
    "bsd-2-clause": ("(?:2|two) clause bsd", "bsd 2 clause"),
    "bsd-3-clause": ("(?:3|three) clause bsd", "bsd 3 clause", "neither the name of .{1,120}? may be used to endorse"),
    "bsd-4-clause": ("(?:4|four) clause bsd", "bsd 4 clause", "all advertising materials mentioning features"),
    "isc": ("isc licen[cs]e", "permission to use copy modify and or distribute this software"),
    "zlib": ("zlib licen[cs]e", "altered source versions must be plainly marked"),
    "unlicense": ("the unlicense", "free and unencumbered software released into the public domain"),
    "wtfpl": ("do what the fuck you want to public licen[cs]e", "wtfpl"),
    "cc0": ("cc0(?: 1 0)?", "creative commons zero", "cc zero"),
    "public-domain": ("(?:released|placed|dedicated) (?:in|into|to) the public domain", "public domain dedication"),
    "psf": ("python software foundation licen[cs]e",),
    "proprietary": ("proprietary and confidential", "unauthori[sz]ed (?:copying|use|reproduction)", "all rights reserved"),
    "copyright": ("copyright (?:c )?(?:19|20)[0-9]{2}", "copyright holders?"),
    "licensed": ("licen[cs]ed under (?:the )?(?:terms of )?", "(?:released|distributed) under (?:the )?(?:terms of )?"),
}
# Texts of which a notice needs one; its own first word where none is named.
NOTICE_KEYWORDS = {
    "bsd-3-clause": "bsd|neither the name of", "bsd-4-clause": "bsd|all advertising materials", "bsd": "bsd",
    "bsd-2-clause": "bsd", "mit": "mit|permission is hereby", "isc": "isc|permission to use", "zlib": "zlib|altered source",
    "unlicense": "unlicense|free and unencumbered", "wtfpl": "the fuck|wtfpl", "cc0": "cc0|cc zero|creative commons",
    "public-domain": "public domain", "psf": "python software", "copyright": "copyright",
    "proprietary": "proprietary and|unauthori|rights reserved", "licensed": "licensed|licenced|under",
}

# Single words of which every keyword above holds one, to pass over most texts quickly.
GATES = (b"licen", b"copyright", b"gpl", b"public", b"apache", b"creative", b"cc", b"bsd", b"permission", b"reserved",
         b"free ", b"under ", b"mit ", b"mozilla", b"mpl", b"eclipse", b"epl", b"cddl", b"eupl", b"european", b"osl", b"afl",
         b"open ", b"artistic", b"cecill", b"latex", b"lppl", b"zope", b"zpl", b"boost", b"odbl", b"gfdl", b"isc ", b"zlib",
         b"neither", b"advertising", b"altered", b"wtfpl", b"fuck", b"python", b"proprietary", b"unauthori", b"affero",
         b"common development")

WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
TOP_PRIORITY = 100


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    needs: bytes = b""  # what the text found must hold


def _rule(label: str, priority: int, keywords: str, pattern: str, needs: bytes = b"") -> Rule:
    return Rule(label, priority, tuple(k.encode() for k in keywords.split("|")), re.compile(f" {pattern}(?= )".encode()), needs)


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, highest priority first: exact versions, then names, then general notices."""
    rules = []
    for label, (name, versions, keyword) in VERSIONED.items():
        # Without a version, a short name such as EPL means a license only beside that word.
        beside = f"(?:licen[cs](?:e|ed|ing) (?:is |under |by )?(?:the )?)?{name}(?: licen[cs]e)?"
        rules.append(_rule(label, 60, keyword, beside, needs=b"licen"))
        for version in versions.split():
            number = f"{name}(?: version)? v?{version.replace('.', ' ')}"
            rules += [_rule(f"{label}-{version}{form}", 80 + 10 * bool(form), keyword, number + words)
                      for form, words in VERSION_FORMS.items()]
    for part, names in CREATIVE_COMMONS.items():
        for lead, name in zip(("cc", "creative commons"), names):
            rules.append(_rule(f"cc-{part}", 60 + 5 * part.count("-"), lead, f"{lead} {name}"))
            rules += [_rule(f"cc-{part}-{v}", 80 + 5 * part.count("-"), lead, f"{lead} {name} {v.replace('.', ' ')}")
                      for v in CC_VERSIONS]
    for label, patterns in NOTICES.items():
        priority = 20 if label in ("copyright", "licensed") else 40 if label == "proprietary" else 70
        rules += [_rule(label, priority, NOTICE_KEYWORDS[label], p) for p in patterns]
    return tuple(sorted(rules, key=lambda r: (-r.priority, r.label)))


@lru_cache(maxsize=1)
def rule_keywords() -> tuple[bytes, ...]:
    return tuple(dict.fromkeys(k for rule in signature_rules() for k in rule.keywords))


# The rarest word of each base phrase, its pattern and its label.
BASE_PATTERNS = [
    (f" {rare} ".encode(), re.compile(f" {phrase.replace(' ', ' +')}(?= )".encode()), BASE_PHRASES[phrase])
    for rare, phrase in zip(("cc", "license", "reserved"), BASE_PHRASES)]


def detections(words: bytes) -> list[tuple[int, int, int, str]]:
    """(start, end, priority, label) of what the rules find in space-joined words, contained ones suppressed."""
    has = {keyword for keyword in rule_keywords() if keyword in words}
    found = [(m.start(), m.end(), rule.priority, rule.label)
             for rule in signature_rules() if has.intersection(rule.keywords)
             for m in rule.pattern.finditer(words) if rule.needs in m.group()]
    # Outer spans first; an equal span goes to the higher priority, then to the first label.
    found.sort(key=lambda d: (d[0], -d[1], -d[2], d[3]))
    kept, open_spans = [], []
    for start, end, priority, label in found:
        open_spans = [span for span in open_spans if span[0] > start]
        if not any(stop >= end and rank >= priority for stop, rank in open_spans):
            kept.append((start, end, priority, label))
            open_spans.append((end, priority))
    return kept


def _count_words(words: bytes) -> int:
    filled = np.frombuffer(words, np.uint8) != 32
    return int(filled[:1].sum() + (filled[1:] & ~filled[:-1]).sum())


def scan_text(text: str | None) -> tuple:
    """Word count, base phrase places (count, first, last), base labels, all labels and a score."""
    words = b" " + text_bytes(text).translate(WORD_BYTES) + b" "
    places, base = [], set()
    for keyword, pattern, label in BASE_PATTERNS:
        if keyword in words and (starts := [m.start() for m in pattern.finditer(words)]):
            places += starts
            base.add(label)
    found = detections(b" " + b" ".join(words.split()) + b" ") if places or any(k in words for k in GATES) else []
    labels = base | {label for *_, label in found}
    score = max([priority for _, _, priority, _ in found], default=0) / TOP_PRIORITY
    first, last = (_count_words(words[:at + 1]) for at in (min(places), max(places))) if places else (None, None)
    return (_count_words(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(1.0, score))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and labels of every whole text, one row per input row.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. A null or empty text has no words, no labels and score 0. The score
    is the priority of the most specific detection, from 0 to 1.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(frames):
        for frame in blocks(frames):
            found = pd.DataFrame([scan_text(t) for t in frame["text"]], columns=names)
            found["first_word"], found["last_word"] = found["first_word"].astype("Int64"), found["last_word"].astype("Int64")
            yield found.assign(key=frame["key"].values)[["key", *names]]

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
        "last_word long, base_labels string, labels string, score double").withColumnRenamed("key", key)


@query
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan(spark.read.parquet(table_path(data_dir, "documents")))
