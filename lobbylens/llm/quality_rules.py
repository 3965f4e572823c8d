"""Quality rules: a learned decision list over text statistics, as one Spark conditional expression.

Statistics of every whole text are taken in one Arrow pass. From labelled rows, sequential covering
grows one rule at a time: a conjunction of thresholds that separates low quality from the rest. Each rule
is pruned on rows that it was not grown on, and kept only if it is still precise there. The ordered rules
become nested ``when`` conditions that anyone can read.

Two base rules come first: too few words, and too many words in repeated passages. Null and empty texts
have no words and so fail. The learner sees at most ``sample_rows`` labelled rows, chosen by a hash of
the id; with too few labels the list is empty and only the base rules decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .toxicity import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 5
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_upper_words", "n_end_marks", "n_lines", "n_digits",
)
#: What rules may test: shares that don't depend on the length of a text, and the length itself.
FEATURES = {
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "upper_share": "n_upper_words / n_words",
    "end_marks_per_word": "n_end_marks / n_words",
    "digits_per_char": "n_digits / word_chars",
    "words": "n_words",
}


def text_statistics(text: str | None) -> list[int]:
    """The values of ``STATISTICS`` for one text."""
    words = WORD.findall(text) if text else []
    if not words:
        return [0] * len(STATISTICS)
    number: dict[str, int] = {}
    code = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    covered = 0
    if len(words) > WINDOW and len(number) < len(words):
        n = len(words) - WINDOW + 1
        window = np.zeros(n, np.uint64)
        for k in range(WINDOW):
            window = (window ^ code[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            window ^= window >> np.uint64(29)
        order = np.argsort(window, kind="stable")
        same = window[order[1:]] == window[order[:-1]]
        if same.any():
            twice = np.zeros(n, bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            edge = np.zeros(len(words) + 1, np.int64)
            starts = np.flatnonzero(twice)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + WINDOW, -1)
            covered = int((np.cumsum(edge) > 0).sum())
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), covered,
        len(number), sum(map(str.isupper, number)) * len(words) // len(number), text.count("!") + text.count("?"), len(lines),
        sum(map(text.count, "0123456789")),
    ]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the columns of ``STATISTICS``, replacing columns so named."""
    ship_package(docs.sparkSession)
    docs = docs.drop(*STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_statistics(t.as_py()) for t in batch.column(text)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v) for v in values.T)], names=[*batch.schema.names, *STATISTICS]
            )

    return docs.mapInArrow(measure, docs.select("*", *(F.lit(None).cast("long").alias(c) for c in STATISTICS)).schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(feature, is_above, threshold)`` conditions that marks low quality."""

    conditions: tuple[tuple[str, bool, float], ...]

    def matches(self, values: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(values.values()))), bool)
        for name, above, limit in self.conditions:
            hit &= values[name] > limit if above else values[name] <= limit
        return hit

    def __str__(self) -> str:
        return " AND ".join(f"({FEATURES[n]}) {'>' if above else '<='} {limit!r}D" for n, above, limit in self.conditions)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Adds the condition with the best information gain until only low-quality rows match."""
    conditions: tuple = ()
    hit = np.ones(len(bad), bool)
    while len(conditions) < most and (~bad[hit]).any():
        p, n = bad[hit].sum(), hit.sum()
        best = (1e-9, None)
        for name, column in values.items():
            v = column[hit]
            order = np.argsort(v, kind="stable")
            v, good = v[order], np.cumsum(bad[hit][order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                tp = p - good[cut] if above else good[cut]
                size = n - cut - 1 if above else cut + 1
                gain = tp * (np.log(tp.clip(0.5) / size) - np.log(p / n))
                if len(gain) and gain.max() > best[0]:
                    k = cut[gain.argmax()]
                    best = (gain.max(), (name, above, float((v[k] + v[k + 1]) / 2)))
        if best[1] is None:
            break
        conditions += (best[1],)
        hit &= Rule(conditions[-1:]).matches(values)
    return Rule(conditions)


def learn_decision_list(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, conditions: int = 4, rules: int = 12
) -> list[Rule]:
    """Ordered rules by sequential covering; two thirds of the rows grow a rule, one third prunes it."""
    found: list[Rule] = []
    third = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    while len(found) < rules and bad[left & ~third].sum() >= 5:
        part = lambda rows: {k: v[rows] for k, v in values.items()}
        rule = _grow(part(left & ~third), bad[left & ~third], conditions)
        held, truth = part(left & third), bad[left & third]

        def worth(r: Rule) -> float:
            hit = r.matches(held)
            return (truth[hit].sum() - (~truth[hit]).sum()) / max(1, hit.sum())

        while len(rule.conditions) > 1 and worth(Rule(rule.conditions[:-1])) >= worth(rule):
            rule = Rule(rule.conditions[:-1])
        hit = rule.matches(held)
        if not rule.conditions or hit.sum() < 2 or truth[hit].mean() < precision:
            break
        found.append(rule)
        left &= ~rule.matches(values)
    return found


def train_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> list[Rule]:
    """Learns from labelled documents outside the held-out fold; conflicting labels of an id count as low."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = (
        sample.where("n_words >= 10 AND 100 * n_repeat_words <= 20 * n_words")
        .select("doc_id", "quality", *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()))
        .toPandas().sort_values(["doc_id", *FEATURES])
    )
    if not len(rows):
        return []
    return learn_decision_list({n: rows[n].to_numpy() for n in FEATURES}, rows["quality"].to_numpy() == 0)


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def verdict(rules: list[Rule]) -> Column:
    """Whether a text is kept: the first rule that matches rejects it."""
    out = F.when(base_failed(), False)
    for rule in rules:
        out = out.when(F.expr(str(rule)), False)
    return out.otherwise(True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = train_quality_rules(docs, read_table(spark, folder, "labels"))
    return with_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), verdict(rules).alias("kept"),
    )
