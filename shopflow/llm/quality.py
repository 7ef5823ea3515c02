"""A document quality classifier that learns from weak labels.

Simple labellers vote on each document: does it look like noise, does it look
toxic? They overlap and err. For each of the two questions,
expectation-maximisation estimates every labeller's accuracy from how often the
labellers agree, over all documents, which gives each combination of votes a
probability. These probabilities are the labels from which a linear scorer over
hashed features (votes, coarse text statistics, words and word beginnings) is
trained. The scorer then judges every document. Where documents are reviewed,
their labels are taken as certain, both in the estimate and in training. A first
scorer, fitted on them alone, then votes on the others of the training sample: it
knows insults in languages that the labellers don't know.

Votes are counted over all documents. The scorer alone is fitted on a sample, of
about ``TRAIN_ROWS`` reviewed and as many other documents, chosen by a hash of the id.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.scratch import free_name

TRAIN_ROWS = 4000
TRAIN_CHARS = 50_000  # longer documents are judged like all others, but the scorer isn't fitted on them
FEATURES = 2**20
TELLING = 5.0  # standard deviations from chance

# Insults, as nouns and as adjectives: two overlapping signs of toxicity.
INSULTS = frozenset("clown fool idiot imbecile jerk loser moron scum trash".split())
SLURS = frozenset("disgusting dumb pathetic stupid ugly useless vile worthless".split())

# Bytes of ordinary prose; ASCII signs that are not among them are rare there.
_ORDINARY = bytes([*range(128, 256), *b" \t\n\x0b\x0c\r.,;:'\"()?-", *map(ord, string.ascii_letters + string.digits)])
_SIGNS = string.punctuation


@dataclass(frozen=True)
class Evidence:
    """What one document shows: coarse statistics, the labellers' votes, and its words."""

    noise: tuple[bool, ...]
    toxic: tuple[bool, ...]
    shares: dict[str, float]
    tokens: list[str]
    words: set[str]


def evidence(text: str) -> Evidence:
    tokens = text.split()
    count = max(len(tokens), 1)
    lower = text.lower().split()
    words = {w.strip(_SIGNS) for w in set(lower)}
    odd = len(text.encode("utf-8", "replace").translate(None, _ORDINARY))
    shares = {
        "odd": odd / max(len(text) - len(tokens), 1),  # signs that prose rarely has
        "shouted": sum(map(str.isupper, tokens)) / count,
        "repeated": sum(map(eq, tokens, tokens[1:])) / count,
        "bare": sum(t in _SIGNS for t in tokens) / count,  # signs that stand alone
    }
    enough = len(tokens) >= 5  # a few words show no pattern
    noise = (
        enough and shares["odd"] > 0.06,
        enough and shares["shouted"] > 0.3,
        enough and shares["repeated"] > 0.2,
        enough and shares["bare"] > 0.15,
        enough and shares["odd"] + shares["repeated"] + shares["shouted"] > 0.25,
    )
    nouns, adjectives = len(words & INSULTS), len(words & SLURS)
    return Evidence(noise, (nouns > 0, adjectives > 0, nouns + adjectives > 1), shares, lower, words)


def features(found: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their values.

    Votes, statistics in steps and words count as present. Word beginnings count
    by their share of the text, up to one word in fifty.
    """
    names = [f"v {kind} {i}" for kind in ("noise", "toxic") for i, vote in enumerate(getattr(found, kind)) if vote]
    names += [f"v any {kind}" for kind in ("noise", "toxic") if any(getattr(found, kind))]
    names += [f"s {name} {int(20 * share)}" for name, share in found.shares.items()]
    names += ["always", *found.words]
    stems = Counter(w[:5] for w in found.tokens if len(w) > 5)
    stems.update(w[:7] for w in found.tokens if len(w) > 7)
    names += map("s:".__add__, stems)
    values = np.ones(len(names), np.float32)
    if stems:
        shares = np.fromiter(stems.values(), np.float32, len(stems)) / len(found.tokens)
        values[-len(stems):] = np.minimum(50 * shares, 1)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names)) % np.uint64(FEATURES)
    return hashed.astype(np.int64), values


ALWAYS = xxhash.xxh3_64_intdigest("always") % FEATURES  # the feature that every document has


def estimate_labels(votes: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None, rounds: int = 200) -> np.ndarray:
    """The probability of the bad class for each row of ``votes``, seen ``counts`` times.

    Where ``known`` is not NaN, it is that probability.

    A labeller is described by how often it votes on bad and on good documents.
    Labellers start out better than chance, which tells the classes apart.
    """
    known = np.full(len(votes), np.nan) if known is None else known
    posterior = np.where(np.isnan(known), np.clip(votes.mean(axis=1) * 2, 0.02, 0.98), known)
    for _ in range(rounds):
        bad, good = counts * posterior, counts * (1 - posterior)
        prior = (bad.sum() + 1) / (counts.sum() + 2)
        on_bad = (bad @ votes + 1) / (bad.sum() + 2)
        on_good = (good @ votes + 0.1) / (good.sum() + 2)
        log_odds = (np.log(prior / (1 - prior)) + votes @ np.log(on_bad / on_good)
                    + (1 - votes) @ np.log((1 - on_bad) / (1 - on_good)))
        posterior = np.where(np.isnan(known), 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))), known)
    return posterior


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression with soft labels.

    Features take part if they go with the label far more, or less, than chance
    would have it: thousands of ordinary words would otherwise drown the few that tell.
    """
    doc = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    index, value = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    used, feature = np.unique(index, return_inverse=True)
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    spread = np.sqrt(prior * (1 - prior) * np.bincount(feature, value**2))
    telling = np.abs(np.bincount(feature, value * (labels[doc] - prior))) > TELLING * spread
    telling[np.searchsorted(used, ALWAYS)] = True
    kept = telling[feature]
    doc, feature, value = doc[kept], feature[kept], value[kept]
    weights, squares = np.zeros(len(used)), np.full(len(used), 1e-8)
    for _ in range(rounds):
        score = np.bincount(doc, weights[feature] * value, len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(feature, error[doc] * value, len(used)) / len(rows) + 1e-4 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    full = np.zeros(FEATURES, np.float32)
    full[used] = weights
    return full


def _chance(weights: np.ndarray, index: np.ndarray, value: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[index] @ value, -30, 30))))


@dataclass(frozen=True)
class QualityModel:
    """One linear scorer for noise and one for toxicity."""

    noise: np.ndarray
    toxic: np.ndarray


def _sampled(id_col: str, share: float) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(2**31)) <= F.lit(int(share * 2**31))


def fit_quality_model(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> QualityModel:
    """Fit the classifier on ``docs``.

    ``labels`` (``doc_id``, ``quality`` and ``toxic``, each 0 or 1) are reviewed
    documents, if there are any. Few or none of them still give a working model.
    With no documents to learn from, the model keeps everything.
    """
    def votes(found: Evidence) -> str:
        return "".join(str(int(v)) for v in found.noise + found.toxic)

    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(evidence(t or "")))

    @F.pandas_udf("votes string, features binary, values binary")
    def learn_from(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = evidence(text or "")
            index, value = features(found)
            rows.append((votes(found), index.astype(np.int32).tobytes(), value.tobytes()))
        return pd.DataFrame(rows, columns=["votes", "features", "values"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if labels is None:
        labels = texts.limit(0).select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    reviewed = (labels.select("doc_id", "quality", "toxic").dropna().groupBy("doc_id")
                .agg(F.avg(1.0 - F.col("quality")).alias("noise"), F.avg("toxic").alias("toxic")))
    # One row for each combination of at most 2**8 votes and a review, however many documents there are.
    seen = (texts.select("doc_id", vote("text").alias("votes")).join(reviewed, "doc_id", "left")
            .groupBy("votes", "noise", "toxic").count().collect())

    def share(is_reviewed: bool) -> float:
        return min(1.0, TRAIN_ROWS / max(sum(r["count"] for r in seen if (r.noise is not None) == is_reviewed), 1))

    usable = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= TRAIN_CHARS)
    known = usable.where(_sampled("doc_id", share(True))).join(reviewed.where(_sampled("doc_id", share(True))), "doc_id")
    others = usable.where(_sampled("doc_id", share(False))).join(reviewed, "doc_id", "left_anti")
    picked = [r for part in (known, others.withColumns({"noise": F.lit(None), "toxic": F.lit(None)}))
              for r in part.limit(2 * TRAIN_ROWS).select("noise", "toxic", learn_from("text").alias("learned")).collect()]
    if not picked:
        return QualityModel(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32))

    rows = [(np.frombuffer(r.learned.features, np.int32), np.frombuffer(r.learned["values"], np.float32)) for r in picked]
    table, counts = np.array([list(map(int, r.votes)) for r in seen], float), np.array([r["count"] for r in seen], float)

    def fit(kind: str, voters: slice) -> np.ndarray:
        estimated = estimate_labels(table[:, voters], counts, np.array([r[kind] for r in seen], float))
        chance = {r.votes: p for r, p in zip(seen, estimated) if r[kind] is None}
        goals = np.array([chance[r.learned.votes] if r[kind] is None else r[kind] for r in picked])
        certain = [i for i, r in enumerate(picked) if r[kind] is not None]
        if certain and len(certain) < len(picked):
            first = fit_scorer([rows[i] for i in certain], goals[certain])
            told = np.array([_chance(first, *row) for row in rows])
            told[certain] = 0
            goals = np.where(told > 0.5, np.maximum(goals, told), goals)
        return fit_scorer(rows, goals)

    return QualityModel(fit("noise", slice(0, 5)), fit("toxic", slice(5, None)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct of ``noise`` and ``toxic`` probabilities, and that column's name.

    A null text counts as empty. The model has a fixed size and is sent to every executor once.
    """
    name = free_name(docs, "quality")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("noise double, toxic double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = shared.value
        for texts in parts:
            rows = [features(evidence(t or "")) for t in texts]
            chance = lambda w: [_chance(w, *row) for row in rows]
            yield pd.DataFrame({"noise": chance(weights.noise), "toxic": chance(weights.toxic)})

    return docs.withColumn(name, score(F.col(text_col))), name


def drop_low_quality(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id",
                     text_col: str = "text", most: float = 0.5) -> DataFrame:
    """``docs`` without the rows that are noise or toxic with a probability above ``most``."""
    scored, name = score_quality(docs, fit_quality_model(docs, labels, id_col, text_col), text_col)
    return scored.where((F.col(name)["noise"] <= most) & (F.col(name)["toxic"] <= most)).select(*docs.columns)
