"""Toxic spans and document scores from a linear-chain conditional random field.

Every word of a text is one position of a chain with two states, clean and
toxic.  Forward-backward marginals give each word's probability of being
toxic; words above one half form the reported spans, and the marginals of a
document combine into its score.

Labels are given per document, so the words to learn from are labelled first:
a word of a toxic document counts as toxic if it carries an indicator, a whole
word or a word beginning that toxic documents have and clean ones lack.
Indicators are chosen greedily until each toxic document holds several or
none is left that enough documents share.

Null and empty texts have no spans and the score of a text without any toxic
word.  Texts are read whole.  Chains are cut every ``CHAIN`` words so that long texts
are computed side by side; scoring carries the messages across the cuts, so that
marginals are those of the uncut chain, while the fit takes pieces as chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.sampling import labelled_texts
from gearshift.llm.text import (WORD_BYTES, bounded_slices, find_words, hash_prefixes, hash_shingles, hash_words,
                                text_bytes)
from gearshift.session import ship_package

CHAIN = 64
PREFIXES = (4, 5, 6)
SLOTS = 1 << 20
RESULT = "struct<score: double, spans: array<struct<start: int, end: int, score: float>>>"


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Per word: hashes of the whole word and of its beginnings."""
    return [hash_words(data, starts, ends), *hash_prefixes(data, starts, ends, PREFIXES)]


@dataclass(frozen=True)
class SpanModel:
    """Indicator weights, transition factors and the document calibration."""

    keys: np.ndarray
    weights: np.ndarray
    #: Log factors: bias of a toxic word, clean to toxic, toxic to clean, toxic to toxic.
    chain: np.ndarray
    #: Intercept, slope of the log expected number of toxic words, slope of the largest marginal.
    document: np.ndarray

    def slots(self) -> np.ndarray:
        table = np.full(SLOTS, -1, np.int32)
        table[self.keys & np.uint64(SLOTS - 1)] = np.arange(len(self.keys))
        return table


def _known(keys: np.ndarray, table: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each key among the known ones, -1 for others."""
    at = table[keys & np.uint64(SLOTS - 1)]
    hit = np.flatnonzero(at >= 0)
    at[hit[known[at[hit]] != keys[hit]]] = -1
    return at


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word index for every (position, chain), and which of these are real."""
    counts = np.diff(first)
    pieces = -(-counts // CHAIN)
    begin = np.repeat(first[:-1], pieces) + CHAIN * (
        np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    at = begin + np.arange(CHAIN)[:, None]
    return at, at < np.repeat(first[1:], pieces)


def _ratios(odds: np.ndarray, real: np.ndarray, chain: np.ndarray, before: np.ndarray | float = 1, after: np.ndarray | float = 1
            ) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages, toxic over clean, given those that reach each chain from ``before`` and ``after`` it.

    With two states a message is fixed by one ratio, so no scaling is needed.
    """
    enter, leave, stay = np.exp(chain[1:]).astype(odds.dtype)
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    ahead[0], back[-1] = odds[0] * before, after
    for t in range(1, len(odds)):
        ahead[t] = odds[t] * (enter + stay * ahead[t - 1]) / (1 + leave * ahead[t - 1])
    for t in range(len(odds) - 2, -1, -1):
        later = odds[t + 1] * back[t + 1]
        back[t] = np.where(real[t + 1], (leave + stay * later) / (1 + enter * later), after)
    return ahead, back


def _passed_on(odds: np.ndarray, real: np.ndarray, gain: float, loss: float, stay: float, place: np.ndarray, step: int
               ) -> np.ndarray:
    """The message that reaches each piece from the pieces before it (``step`` 1) or after it (-1) in its text.

    A word turns a message r into (gain + stay o r) / (1 + loss o r) with its odds o,
    so a whole piece acts as the product of 2 x 2 matrices.  ``place`` numbers the
    pieces of each text from the end at which messages start.
    """
    a, b, c, d = np.ones(odds.shape[1]), np.zeros(odds.shape[1]), np.zeros(odds.shape[1]), np.ones(odds.shape[1])
    for t in range(len(odds))[::step]:
        o, here = odds[t].astype(np.float64), real[t]
        new = gain * c + stay * o * a, gain * d + stay * o * b, c + loss * o * a, d + loss * o * b
        size = np.maximum(np.maximum(new[0], new[1]), np.maximum(new[2], new[3]))
        a, b, c, d = (np.where(here, x / size, y) for x, y in zip(new, (a, b, c, d)))
    message, order = np.ones(odds.shape[1]), np.argsort(place, kind="stable")
    begin = np.searchsorted(place[order], np.arange(place.max() + 2))
    for k in range(1, len(begin) - 1):
        now = order[begin[k]:begin[k + 1]]
        source = now - step
        r = message[source]
        message[now] = (a[source] * r + b[source]) / (c[source] * r + d[source])
    return message


def _marginals(score: np.ndarray, first: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic."""
    out = np.zeros(len(score), np.float32)
    if len(score):
        at, real = _chains(first)
        odds = np.exp(np.clip(score + np.float32(chain[0]), -30, 30))[np.minimum(at, len(score) - 1)]
        enter, leave, stay = np.exp(chain[1:])
        pieces = -(-np.diff(first) // CHAIN)
        place = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        before = after = 1.0
        if place.any():
            before = _passed_on(odds, real, enter, leave, stay, place, 1)
            after = _passed_on(odds, real, leave, enter, stay, np.repeat(pieces, pieces) - 1 - place, -1)
        ahead, back = _ratios(odds, real, chain, before, after)
        both = ahead * back
        out[at[real]] = (both / (1 + both))[real]
    return out


def _document_features(marginal: np.ndarray, first: np.ndarray) -> np.ndarray:
    total, most = np.zeros(len(first) - 1), np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        total[filled] = np.add.reduceat(marginal.astype(np.float64), first[filled])
        most[filled] = np.maximum.reduceat(marginal, first[filled])
    return np.stack([np.ones(len(total)), np.log1p(total), most], axis=1)


def _indicators(keys: np.ndarray, doc: np.ndarray, toxic: np.ndarray, cover: int) -> np.ndarray:
    """Greedy choice of keys that toxic documents hold and clean ones lack.

    A key must be in so many toxic documents that chance would hardly (one in
    a hundred) put any of all keys into as many and into no clean one.
    """
    names, key = np.unique(keys, return_inverse=True)
    pairs = np.unique(key * len(toxic) + doc)
    key, doc = pairs // len(toxic), pairs % len(toxic)
    scale, share = toxic.sum() / max((~toxic).sum(), 1), min(toxic.mean(), 0.9)
    least = max(3, int(np.ceil(np.log(100 * len(names)) / -np.log(share)))) if share else 1
    in_clean = np.bincount(key[~toxic[doc]], minlength=len(names)) * scale
    in_toxic = np.bincount(key[toxic[doc]], minlength=len(names))
    fit = (in_toxic >= least) & (in_clean <= 0.05 * in_toxic)
    keep = fit[key] & toxic[doc]
    key, doc = key[keep], doc[keep]
    order = np.argsort(key, kind="stable")
    by_key, span = doc[order], np.searchsorted(key[order], np.arange(len(names) + 1))
    need, chosen = np.where(toxic, cover, 0), []
    while len(key):
        gain = np.bincount(key, weights=need[doc] > 0, minlength=len(names)) - in_clean
        gain[chosen] = 0
        best = int(np.argmax(gain))
        if gain[best] < least:
            break
        chosen.append(best)
        need[by_key[span[best]:span[best + 1]]] -= 1
    return names[chosen]


def fit_span_model(texts: pa.Array, toxic: np.ndarray, toxic_share: float, steps: int = 40) -> SpanModel:
    """Fit on labelled texts; ``toxic_share`` is the share of toxic documents where the model will be used.

    Near copies are counted once, so that words which only the copies of one
    text share don't become indicators.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets, WORD_BYTES)
    kinds = _word_keys(data, starts, ends)
    doc = np.repeat(np.arange(len(toxic)), np.diff(first))
    runs, run_first = hash_shingles(kinds[0], first, 4)
    single = np.zeros(len(toxic), bool)
    filled = np.flatnonzero(np.diff(run_first))
    if len(filled):
        _, one = np.unique(np.minimum.reduceat(runs, run_first[filled]), return_index=True)
        single[filled[one]] = True
    kept = single[doc]
    known = np.zeros(0, np.uint64)
    if kept.any():
        number = np.cumsum(single) - 1
        known = _indicators(np.concatenate([k[kept] for k in kinds]), np.tile(number[doc[kept]], len(kinds)),
                            toxic[single], cover=12)
    _, one = np.unique(known & np.uint64(SLOTS - 1), return_index=True)
    known = known[np.sort(one)]
    model = SpanModel(known, np.zeros(len(known) + 1, np.float32), np.array([-3.0, 0, 0, 0]), np.zeros(3))
    table = model.slots()
    found = [_known(k, table, known) for k in kinds]
    target = (np.max(found, axis=0) >= 0) & toxic[doc] if len(doc) else np.zeros(0, bool)
    weights, chain = _fit_chain(found, target, first, len(known), steps)
    marginal = _marginals(sum(weights[f] for f in found), first, chain)
    if not toxic.any():
        return SpanModel(known, weights, chain, np.array([-4.0, 0, 0]))
    mean = toxic.mean()
    share = np.where(toxic, toxic_share / max(mean, 1e-9), (1 - toxic_share) / max(1 - mean, 1e-9))
    return SpanModel(known, weights, chain, _logistic(_document_features(marginal, first), toxic, share))


def _fit_chain(found: list[np.ndarray], target: np.ndarray, first: np.ndarray, size: int, steps: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent with Adam on the log-likelihood of the labelled words."""
    weights, chain = np.zeros(size + 1, np.float32), np.array([-3.0, 0.0, 0.0, 0.0])
    if not len(target):
        return weights, chain
    at, real = _chains(first)
    safe = np.minimum(at, len(target) - 1)
    truth = (target[safe] & real).astype(np.float32)
    pair = real[1:]
    seen = np.array([truth.sum(), ((1 - truth[:-1]) * truth[1:])[pair].sum(),
                     (truth[:-1] * (1 - truth[1:]))[pair].sum(), (truth[:-1] * truth[1:])[pair].sum()])
    mean, power = np.zeros(size + 4), np.zeros(size + 4)
    scale = max(truth.sum(), 1.0)
    hits = [(np.flatnonzero(f >= 0), f[f >= 0]) for f in found]
    for step in range(1, steps + 1):
        emission = np.full(len(target), chain[0], np.float32)
        for words, keys in hits:
            emission[words] += weights[keys]
        odds = np.exp(np.clip(emission, -30, 30))[safe]
        ahead, back = _ratios(odds, real, chain)
        both = ahead * back
        marginal = np.where(real, both / (1 + both), 0)
        later = odds[1:] * back[1:]
        enter, leave, stay = np.exp(chain[1:])
        joint = np.stack([enter * later, leave * ahead[:-1], stay * ahead[:-1] * later])
        joint /= 1 + joint.sum(axis=0)
        error = np.zeros(len(target), np.float32)
        error[at[real]] = (truth - marginal)[real]
        slope = np.concatenate([
            sum(np.bincount(keys, weights=error[words], minlength=size) for words, keys in hits),
            seen - np.append(marginal.sum(), (joint * pair).sum(axis=(1, 2)))])
        slope = slope / scale - 1e-3 * np.append(weights[:-1], chain)
        mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        move = 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        weights[:-1] += move[:size].astype(np.float32)
        chain = np.clip(chain + move[size:], -12, 12)
    return weights, chain


def _logistic(features: np.ndarray, truth: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, slopes held by a small penalty."""
    beta = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (share * (truth - p)) - 0.1 * beta
        curve = (features * (share * p * (1 - p) + 1e-9)[:, None]).T @ features + 0.1 * np.eye(len(beta))
        beta = beta + np.linalg.solve(curve, slope)
    return beta


def _score(column: pa.Array, model: SpanModel, table: np.ndarray) -> pa.Array:
    data, offsets = text_bytes(column)
    starts, ends, first = find_words(data, offsets, WORD_BYTES)
    emission = np.zeros(len(starts), np.float32)
    for keys in _word_keys(data, starts, ends):
        emission += model.weights[_known(keys, table, model.keys)]
    marginal = _marginals(emission, first, model.chain)
    score = 1 / (1 + np.exp(-np.clip(_document_features(marginal, first) @ model.document, -30, 30)))
    toxic = np.flatnonzero(marginal >= 0.5)
    # Neighbouring toxic words of one document form one span.
    opens = np.ones(len(toxic), bool)
    opens[1:] = np.diff(toxic) > 1
    opens |= np.isin(toxic, first)
    begin = np.flatnonzero(opens)
    close = np.append(begin[1:], len(toxic))[:len(begin)] - 1
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    owner = np.searchsorted(first, toxic[begin], side="right") - 1
    base = points[offsets[owner]]
    spans = pa.StructArray.from_arrays([
        pa.array((points[starts[toxic[begin]]] - base).astype(np.int32)),
        pa.array((points[ends[toxic[close]]] - base).astype(np.int32)),
        pa.array(np.maximum.reduceat(marginal[toxic], begin) if len(begin) else np.zeros(0, np.float32)),
    ], ["start", "end", "score"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32)),
                                     spans)
    return pa.StructArray.from_arrays([pa.array(score), lists], ["score", "spans"])


def toxicity(text: Column, model: SpanModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``spans`` (code points, end exclusive) of a text column."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.slots()
        for column in columns:
            parts = [_score(part, model, table) for part in bounded_slices(column, 1 << 20)]
            yield pa.concat_arrays(parts) if parts else _score(column, model, table)

    return F.arrow_udf(run, RESULT).asNondeterministic()(text)


def train(docs: DataFrame, labels: DataFrame, sample: int = 1200) -> SpanModel:
    """Fit on up to ``sample`` labelled documents of each class, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1).  The class shares come from all
    labels.  Without toxic or without clean labels the model finds
    nothing toxic.
    """
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    texts, toxic = labelled_texts(docs, known, [0, 1], sample)
    return fit_span_model(texts, toxic == 1, counts.get(1, 0) / max(sum(counts.values()), 1))
