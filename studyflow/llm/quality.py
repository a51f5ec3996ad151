"""Quality rules: a decision list learned from labelled text statistics.

Statistics and verdicts are Spark expressions throughout. Training reads the
statistics of a bounded number of labelled documents and covers the poor ones
rule by rule: a conjunction of thresholds grows while its gain rises, is
pruned on held-back rows, and joins the list if it is precise there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import with_row
from studyflow.session import query
from studyflow.sources.tables import table_path

SPACE = " \u0009\u000a\u000b\u000c\u000d"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PACKED_POSITION_BITS = 17

# Ratios the rules may test, each from the counts of ``text_statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines_share": "n_dup_lines / n_lines",
    "upper_share": "n_upper / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
    "mean_word_chars": "word_chars / n_words",
}


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row, also where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """Hashes of the three-word windows, in text order."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_words(grams: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from the windows' hashes in text order.

    Windows are sorted by hash, equal neighbours give the places of repeated
    windows, and each place adds the words its predecessor didn't cover. A
    place is packed into the low bits of the hash; texts of 2^17 words and more
    sort (hash, place) pairs instead.
    """
    low = (1 << PACKED_POSITION_BITS) - 1
    packed = F.sort_array(F.transform(
        grams, lambda g, i: g.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.cast("long").alias("i"))))

    def repeated(ordered: Column, gram) -> Column:
        return F.filter(ordered, lambda x, i: F.coalesce(
            ((i > 0) & (gram(F.get(ordered, i - 1)) == gram(x))) | (gram(F.get(ordered, i + 1)) == gram(x)),
            F.lit(False)))

    def covered(ordered: Column, gram, place) -> Column:
        places = F.sort_array(F.transform(_bind(ordered, lambda o: repeated(o, gram)), place))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(places, start, lambda s, p: F.struct(
            (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")))["n"]

    return (
        F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long"))
        .when(F.size(grams) <= low, covered(packed, lambda x: F.shiftright(x, PACKED_POSITION_BITS),
                                            lambda x: x.bitwiseAND(F.lit(low).cast("long"))))
        .otherwise(covered(pairs, lambda x: x["g"], lambda x: x["i"])))


def text_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts over each whole text, beside the columns named in ``keep`` (default: doc_id).

    Words are runs of anything but ASCII white space. A null or empty text has
    zero in every count. Repeated rows are kept.
    """
    keep = ["doc_id"] if keep is None else keep
    body = F.coalesce(F.col("body"), F.lit(""))
    rows = docs.select(*keep, F.col(text).alias("body"))
    rows = rows.select(
        *keep,
        F.filter(F.split(F.translate(body, SPACE[1:], " " * 5), " "), lambda w: w != "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: F.rtrim(F.translate(line, SPACE[1:], " " * 5)) != "").alias("lines"),
        _count_of(body, SYMBOLS).cast("long").alias("n_symbols"),
        _count_of(body, "!").cast("long").alias("n_exclamations"),
        F.length(F.regexp_replace(body, "[^\\p{Lu}]+", "")).cast("long").alias("n_upper"))
    return rows.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _bind(_bind(F.col("words"), _window_hashes), _repeated_words).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_upper", "n_exclamations")


def with_features(statistics: DataFrame) -> DataFrame:
    """The ratios that rules test; a ratio over nothing is zero."""
    return statistics.withColumns({
        name: F.coalesce(F.expr("try_divide({}, {})".format(*ratio.split(" / "))), F.lit(0.0))
        for name, ratio in FEATURES.items()})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row) -> bool:
        return row[self.feature] > self.threshold if self.above else row[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a text is poor if all conditions of one of them hold."""

    rules: tuple[tuple[Condition, ...], ...]

    def verdict(self) -> Column:
        """Number (from 1) of the first rule that rejects the row, null if none does."""
        matched = F.lit(None).cast("int")
        for number in range(len(self.rules), 0, -1):
            every = F.lit(True)
            for condition in self.rules[number - 1]:
                every = every & condition.column()
            matched = F.when(every, F.lit(number)).otherwise(matched)
        return matched


def _grow(rows: list, thresholds: dict[str, list[float]], max_conditions: int) -> list[Condition]:
    """Add the condition of highest information gain until only poor rows are covered."""
    rule: list[Condition] = []
    while len(rule) < max_conditions:
        poor = sum(r["poor"] for r in rows)
        if not rows or poor == len(rows):
            break
        base = math.log2(max(poor, 1e-9) / len(rows))
        best, gain = None, 1e-9
        for feature, cuts in thresholds.items():
            for above in (True, False):
                for cut in cuts:
                    condition = Condition(feature, above, cut)
                    p = n = 0
                    for r in rows:
                        if condition.holds(r):
                            n += 1
                            p += r["poor"]
                    if p and p * (math.log2(p / n) - base) > gain:
                        best, gain = condition, p * (math.log2(p / n) - base)
        if best is None:
            break
        rule.append(best)
        rows = [r for r in rows if best.holds(r)]
    return rule


def _worth(rule: list[Condition], rows: list) -> tuple[int, int]:
    covered = [r["poor"] for r in rows if all(c.holds(r) for c in rule)]
    return sum(covered), len(covered) - sum(covered)


def learn_rules(rows: list, max_rules: int = 12, max_conditions: int = 3, cuts: int = 24,
                min_precision: float = 0.95) -> DecisionList:
    """Sequential covering over rows with the features and ``poor`` (0 or 1).

    Every third row is held back for pruning. A rule enters the list if it
    covers poor rows and is at least ``min_precision`` precise on either part.
    Without poor rows the list is empty and rejects nothing.
    """
    grow_rows = [r for i, r in enumerate(rows) if i % 3]
    prune_rows = rows[::3]
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules and any(r["poor"] for r in grow_rows):
        thresholds = {}
        for feature in FEATURES:
            values = sorted({r[feature] for r in grow_rows})
            step = max(1, len(values) // cuts)
            thresholds[feature] = [(a + b) / 2 for a, b in zip(values[::step], values[1::step])]
        rule = _grow(grow_rows, thresholds, max_conditions)
        if not rule:
            break

        def value(r):
            good, bad = _worth(r, prune_rows)
            return (good - bad) / max(1, good + bad)

        while len(rule) > 1 and value(rule[:-1]) >= value(rule):
            rule.pop()
        precise = all(good >= min_precision * (good + bad) for good, bad in
                      (_worth(rule, grow_rows), _worth(rule, prune_rows)))
        if not precise or not _worth(rule, grow_rows)[0]:
            break
        rules.append(tuple(rule))
        grow_rows = [r for r in grow_rows if not all(c.holds(r) for c in rule)]
        prune_rows = [r for r in prune_rows if not all(c.holds(r) for c in rule)]
    return DecisionList(tuple(rules))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 3000) -> DecisionList:
    """Learn from up to ``max_labelled`` labelled documents (``quality`` 0: poor), those of smallest id hash."""
    labelled = (labels.where("doc_id is not null and quality is not null")
                .groupBy("doc_id").agg(F.min("quality").alias("quality"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = (docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
              .withColumn("poor", (F.col("quality") == 0).cast("int")))
    statistics = with_features(text_statistics(sample, keep=["doc_id", "poor"]))
    rows = statistics.where(F.col("n_words") > 0).select("doc_id", "poor", *FEATURES).collect()
    return learn_rules([r.asDict() for r in sorted(rows, key=lambda r: (r["doc_id"], *r[1:]))])


def judge(docs: DataFrame, rules: DecisionList, keep: list[str] | None = None) -> DataFrame:
    """Statistics of each text, ``base_failed`` (too short or too repetitive), the ``rule`` that rejects it, ``kept``.

    A null or empty text has no words and fails. One row per input row.
    """
    return with_features(text_statistics(docs, keep=keep)).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ).withColumn("rule", rules.verdict()).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows whose text passes the base checks and all rules, unchanged."""
    return judge(with_row(docs, text=F.col("text")), rules, keep=["row"]).where("kept").select("row.*")


@query
def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document, by rules learned from the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    rules = fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
