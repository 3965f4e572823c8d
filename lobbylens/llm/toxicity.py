"""Toxicity scores by weak supervision.

Many weak voters look at a document: a seed lexicon, terms and word beginnings that reviewers' labels
point to, and patterns such as shouting. A generative label model estimates, by expectation
maximisation, how often each voter fires on toxic and on clean documents and how far voters repeat each
other; the reviewer's label counts as one more fallible voter. A logistic regression is then trained on
the resulting posterior labels, and scores every document by its distinct terms.

Training uses at most ``sample_rows`` labelled rows, chosen by a hash of the id. Every document is
scored over its whole text. Null and empty texts get the score of a document without any known term.
Conflicting labels of one id count as toxic; rows without a label or an id are not trained on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table

WORD = re.compile(r"[^\W\d_]{2,}")
PREFIX_LENGTHS = (4, 5, 6)

#: Common English insults; a starting lexicon for corpora with few labels.
SEED_LEXICON = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown "
    "imbecile jerk fool crap bastard bitch asshole shit fuck fucking".split()
)
THRESHOLD = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_terms(text: str | None, known: dict[str, tuple] | None = None) -> set:
    """Distinct lower-case words and word beginnings; those that ``known`` maps words to, if given."""
    words = set(WORD.findall(text.lower())) if text else ()
    if known is not None:
        return {t for w in words if w in known for t in known[w]}
    return {t for w in words for t in word_terms(w)}


def word_terms(word: str) -> tuple[str, ...]:
    return (word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n))


def pattern_votes(text: str | None) -> list[bool]:
    """Patterns that may go with abuse: a seed insult, shouting, an insult aimed at the reader."""
    text = text or ""
    words = text.split()
    insult = not SEED_LEXICON.isdisjoint(WORD.findall(text.lower()))
    shouted = sum(map(str.isupper, words))
    aimed = bool(re.search(r"(?i)\byou(?:'re| are)?(?: an?| such an?)? (?:" + "|".join(sorted(SEED_LEXICON)) + r")\b", text))
    return [insult, 2 * shouted > len(words), aimed]


@dataclass
class ToxicityModel:
    """Weights of a logistic regression over terms."""

    bias: float
    weights: dict[str, float]

    def score(self, texts: list[str | None]) -> list[float]:
        memo: dict[str, tuple] = {}
        known = _Terms(self.weights, memo)
        z = [self.bias + sum(self.weights[t] for t in document_terms(text, known)) for text in texts]
        return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()


class _Terms(dict):
    """Maps a word to those of its terms that have a weight; tells quickly that it has none."""

    def __init__(self, weights: dict[str, float], memo: dict[str, tuple]):
        super().__init__(memo)
        self.weights = weights
        self.words = frozenset(t for t in weights if not t.endswith("*"))
        self.starts = frozenset(t[:-1] for t in weights if t.endswith("*"))

    def __contains__(self, word: object) -> bool:
        return word in self.words or word[:4] in self.starts or word[:5] in self.starts or word[:6] in self.starts

    def __missing__(self, word: str) -> tuple[str, ...]:
        return tuple(t for t in word_terms(word) if t in self.weights)


def label_model(votes: np.ndarray, prior: float, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of the positive class for each row of binary votes.

    Each voter fires with one rate on positive and another on negative rows. Votes that go together
    more than the classes explain are correlated, and the voter's evidence is divided by its number of
    such repetitions. ``start``: first guess of the posterior.
    """
    p = start.astype(float)
    votes = votes.astype(np.float32)
    share = np.ones(votes.shape[1])
    for i in range(rounds):
        on = (votes.T @ p + 0.5 * votes.mean(0)) / (p.sum() + 0.5)
        off = (votes.T @ (1 - p) + 0.5 * votes.mean(0)) / ((1 - p).sum() + 0.5)
        on, off = np.clip(on, 1e-4, 1 - 1e-4), np.clip(off, 1e-4, 1 - 1e-4)
        if i in (0, 5):
            rest = votes - np.outer(p, on) - np.outer(1 - p, off)
            spread = np.sqrt((rest**2).sum(0) + 1e-9)
            correlation = np.abs(rest.T @ rest) / np.outer(spread, spread)
            share = 1 / np.where(correlation > 0.3, correlation, 0).sum(0).clip(1)
        fires, silent = share * np.log(on / off), share * np.log((1 - on) / (1 - off))
        z = np.log(prior / (1 - prior)) + votes @ (fires - silent) + silent.sum()
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        prior = float(np.clip(p.mean(), 0.001, 0.999))
    return p


def _logistic(rows: list[np.ndarray], n_terms: int, target: np.ndarray, steps: int = 300) -> tuple[float, np.ndarray]:
    """Ridge-regularised logistic regression on sparse binary rows, by accelerated gradient steps."""
    n = len(rows)
    row = np.concatenate([np.repeat(np.arange(n), [len(r) for r in rows]), np.arange(n)])
    term = np.concatenate([*rows, np.full(n, n_terms)]).astype(np.int64)  # the last term is in every row: the bias
    scale = 1 / np.sqrt(np.bincount(term, minlength=n_terms + 1).clip(1))
    value = scale[term]
    times = lambda w: np.bincount(row, w[term] * value, n)
    back = lambda e: np.bincount(term, e[row] * value, n_terms + 1)
    top = np.ones(n_terms + 1)
    for _ in range(20):
        top = back(times(top / np.linalg.norm(top)))
    step, ridge = 1 / (0.3 * np.linalg.norm(top) + 0.01), np.append(np.full(n_terms, 0.003), 0)
    w = last = np.zeros(n_terms + 1)
    for i in range(steps):
        look = w + i / (i + 3) * (w - last)
        error = 1 / (1 + np.exp(-np.clip(times(look), -30, 30))) - target
        last, w = w, look - step * (back(error) + ridge * look)
    w = w * scale
    return float(w[-1]), w[:-1]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, voters: int = 400) -> ToxicityModel:
    """Learns from documents outside the held-out fold that have a toxicity label."""
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                both[toxic > 0].update(document_terms(text))
        # Terms of clean documents alone can't become voters.
        terms = list(both[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([both[1][t] for t in terms], pa.int64())], names=["term", "toxic"]
        )

    # A term that marks toxic documents is in a fair share of them, so its rivals are few.
    n_toxic = chosen.where("toxic > 0").count()
    least = max(2, n_toxic // 400)
    named = [
        r.term
        for r in sample.mapInArrow(count, "term string, toxic long").groupBy("term").agg(F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= least).orderBy(F.desc("toxic"), "term").limit(60_000).select("term").collect()
    ]
    candidates = {t: i for i, t in enumerate(sorted(named))}
    sent = spark.sparkContext.broadcast(dict.fromkeys(candidates, 0.0))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Terms(sent.value, {})
        index = {t: i for i, t in enumerate(sorted(sent.value))}
        for batch in batches:
            texts = batch.column(0).to_pylist()
            terms = [np.array(sorted(index[t] for t in document_terms(x, known)), np.int32).tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(terms, pa.binary()), pa.array(map(pattern_votes, texts), pa.list_(pa.bool_()))],
                names=["toxic", "terms", "patterns"],
            )

    table = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(look, "toxic int, terms binary, patterns array<boolean>").toArrow()
    sent.unpersist()
    rows = [np.frombuffer(x, np.int32) for x in table["terms"].to_pylist()]
    toxic = np.array(table["toxic"].to_pylist(), float) > 0
    if not len(rows) or not toxic.any() or toxic.all():
        return ToxicityModel(-3.0, dict.fromkeys(sorted(SEED_LEXICON), 4.0))

    n = len(candidates)
    positive = np.bincount(np.concatenate([r for r, t in zip(rows, toxic, strict=True) if t]), minlength=n)
    everywhere = np.bincount(np.concatenate(rows), minlength=n)
    # Evidence that a term's toxic share is not chance, against the number of terms that were tried.
    base = toxic.mean()
    rate = positive / everywhere.clip(1)
    gain = positive * np.log(rate.clip(1e-9) / base) + (everywhere - positive) * np.log((1 - rate).clip(1e-9) / (1 - base))
    names = sorted(candidates)
    seeds = np.array([x in SEED_LEXICON for x in names], bool)
    best = np.flatnonzero((rate > 2 * base) & ((gain > np.log(n) + 1) | seeds))
    best = best[np.argsort(-gain[best], kind="stable")][:voters]
    place = np.full(n, -1)
    place[best] = np.arange(len(best))
    kept = [place[r][place[r] >= 0] for r in rows]
    votes = np.zeros((len(rows), len(best)), bool)
    for i, r in enumerate(kept):
        votes[i, r] = True
    patterns = np.array(table["patterns"].to_pylist(), bool)
    votes = np.column_stack([votes, patterns, ~votes.any(1) & ~patterns[:, 0], toxic])
    posterior = label_model(votes, base, np.where(toxic, 0.9, 0.02))
    # The seed lexicon joins as example rows, so that words which few labels show count too.
    terms = [names[i] for i in best]
    terms += sorted(SEED_LEXICON.difference(terms))
    examples = [np.array([i]) for i, t in enumerate(terms) if t in SEED_LEXICON] * 2
    bias, weights = _logistic([*kept, *examples], len(terms), np.append(posterior, np.full(len(examples), 0.95)))
    return ToxicityModel(bias, dict(zip(terms, weights.tolist(), strict=True)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from the threshold on), replacing columns so named."""
    ship_package(docs.sparkSession)
    docs = docs.drop("score", "predicted")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(sent.value.score(batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    schema = docs.select("*", F.lit(None).cast("double").alias("score")).schema
    return docs.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: id, whether it was kept from training, score and decision."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs.withColumn("held_out", held_out()), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
