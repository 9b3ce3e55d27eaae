"""Toxic spans and document scores from a linear-chain conditional random field.

The chain has two states per word, ordinary and offending.  Word features are
the word itself and its prefixes, so inflected forms of a known stem are found
too.  Only documents are labelled, so a word of a toxic training document is
labelled offending when one of its features occurs in toxic documents far more
often than chance allows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, in_parts, split_words

PREFIXES = (3, 4, 5, 6, 8)

#: Words whose chances are held at a time while fitting.
FIT_WORDS = 300_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[str]:
    """The lower-cased word without outer punctuation, and its proper prefixes."""
    core = _EDGES.sub("", word.lower())
    return [f"={core}", *(core[:n] for n in PREFIXES if len(core) >= n)] if core else []


@dataclass
class SpanModel:
    """Weights of the chain, and the logistic scale from offending words to a document score."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    start: float = 0.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: tuple[float, float] = (1.0, 0.0)

    def emissions(self, distinct: list[str]) -> np.ndarray:
        get = self.weights.get
        return np.array([self.bias + sum(get(f, 0.0) for f in features(w)) for w in distinct], dtype=float)


def marginals(scores: np.ndarray, bounds: np.ndarray, start: float, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many texts laid end to end.

    Returns each word's log odds of being offending, and the forward and
    backward log odds they are made of.  All texts are cut into blocks that
    advance together; a block starts some words early, by which time the chain
    has forgotten where it started (to 1e-9).
    """
    n = len(scores)
    forward, backward = np.zeros(n), np.zeros(n)
    if not n:
        return forward, forward, backward
    first = np.zeros(n, bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    last = np.roll(first, -1)
    cross = abs(moves[0, 0] + moves[1, 1] - moves[0, 1] - moves[1, 0])
    warm = min(n, math.ceil(21 / -math.log(max(math.tanh(cross / 4), 1e-9))) + 1)
    size = max(warm, math.isqrt(n))
    heads = np.arange(0, n, size)
    a, b, c, d = np.exp(moves).ravel()
    odds = np.exp(np.clip(scores, -30, 30))

    state = np.ones(len(heads))
    for step in range(-warm, size):
        at = heads + step
        ok = (at >= 0) & (at < n)
        at = at[ok]
        came = np.where(first[at], math.exp(start), (b + d * state[ok]) / (a + c * state[ok]))
        state[ok] = came * odds[at]
        if step >= 0:
            forward[at] = state[ok]
    state = np.ones(len(heads))
    for step in range(size + warm - 1, -1, -1):
        at = heads + step
        ok = at < n
        at = at[ok]
        after = np.minimum(at + 1, n - 1)
        coming = state[ok] * odds[after]
        state[ok] = np.where(last[at], 1.0, (c + d * coming) / (a + b * coming))
        if step < size:
            backward[at] = state[ok]
    forward, backward = np.log(forward), np.log(backward)
    return forward + backward, forward, backward


def _evidence(hits: float, others: float, share: float) -> float:
    """How surprising so many toxic documents among those with a feature are (log odds against chance)."""
    total = hits + others
    p = hits / total
    if p <= share:
        return 0.0
    return total * (p * math.log(p / share) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0.0))


def label_words(words: Words, toxic: np.ndarray) -> tuple[np.ndarray, list[list[str]]]:
    """1 for words of toxic texts with a feature that marks them, else 0; and the features worth a weight.

    Features are listed by distinct word.  Those in fewer than three texts say
    nothing about other texts and are left out.
    """
    share = float(np.clip(toxic.mean(), 1e-3, 0.9)) if len(toxic) else 0.5
    owner = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    names = [features(w) for w in words.distinct]
    every = {name: k for k, name in enumerate(dict.fromkeys(f for x in names for f in x))}
    sizes = np.array([len(x) for x in names], dtype=np.int64)
    of_word = np.array([every[f] for x in names for f in x], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    total, hits = np.zeros(len(every), np.int32), np.zeros(len(every), np.int32)
    for text, offending in enumerate(toxic.tolist()):
        held = np.unique(words.codes[words.bounds[text] : words.bounds[text + 1]])
        n = sizes[held]
        found = np.unique(of_word[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[held], n)])
        total[found] += 1
        hits[found] += offending
    bar = math.log(max(int((total >= 3).sum()), 1)) + 5
    likely = np.flatnonzero((total >= 3) & (hits > 0) & (hits >= 0.8 * total))
    marking = np.zeros(len(every), bool)
    marking[[k for k in likely.tolist() if _evidence(hits[k], total[k] - hits[k], share) > bar]] = True
    marked = np.bincount(np.repeat(np.arange(len(names)), sizes), marking[of_word], len(names)) > 0
    return (marked[words.codes] & toxic.astype(bool)[owner]).astype(int), [[f for f in x if total[every[f]] >= 3] for x in names]


def _gradient(scores: np.ndarray, tags: np.ndarray, use: np.ndarray, bounds: np.ndarray, start: float, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels less expectations: by word, and summed for bias, start, entering and staying in the offending state."""
    first = np.zeros(len(tags), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    inner = np.flatnonzero(~first)
    odds, forward, backward = marginals(scores, bounds, start, moves)
    gap = np.where(use, tags - 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)
    # Chance of each pair of neighbouring states, from the forward and backward odds.
    left, right = forward[inner - 1], scores[inner] + backward[inner]
    pair = np.stack([np.zeros(len(inner)), left, right + moves[0, 1], left + right + moves[1, 1]])
    pair = np.exp(pair - pair.max(axis=0))
    pair /= pair.sum(axis=0)
    was, now, on = tags[inner - 1], tags[inner], use[inner]
    return gap, np.array([gap.sum(), gap[first].sum(), ((1 - was) * now - pair[2])[on].sum(), (was * now - pair[3])[on].sum()])


def fit_spans(texts: list[str], toxic: list[int], rounds: int = 40, rate: float = 0.5, penalty: float = 1e-4) -> SpanModel:
    """Fit the chain by gradient ascent on the likelihood of the labelled words."""
    model, labels = SpanModel(), np.array(toxic, dtype=int)
    words = split_words(pa.array(texts, pa.string()))
    if not len(words.codes):
        return model
    tags, names = label_words(words, labels)
    owner = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
    explained = (labels == 0) | (np.bincount(owner, tags, len(labels)) > 0)
    use = explained[owner]
    index = {name: k for k, name in enumerate(dict.fromkeys(f for x in names for f in x))}
    word_of = np.repeat(np.arange(len(names)), [len(x) for x in names])
    feature_of = np.array([index[f] for x in names for f in x], dtype=int)
    weights = np.zeros(len(index))
    slope = np.full(len(index), 1e-6)  # squared gradients so far, by weight
    rest, rest_slope = np.array([model.bias, model.start, 0.0, 0.0]), np.full(4, 1e-6)  # bias, start, leaving and staying
    total = max(int(tags.sum()), 1)
    cuts = np.unique(np.append(np.searchsorted(words.bounds, np.arange(0, len(tags), FIT_WORDS)), len(labels)))
    for _ in range(rounds):
        moves = np.array([[0.0, rest[2]], [0.0, rest[3]]])
        emissions = rest[0] + np.bincount(word_of, weights[feature_of], len(names))
        gaps, more = np.zeros(len(names)), np.zeros(4)
        for low, high in zip(cuts, cuts[1:]):
            bounds = words.bounds[low : high + 1] - words.bounds[low]
            part = slice(words.bounds[low], words.bounds[high])
            gap, changes = _gradient(emissions[words.codes[part]], tags[part], use[part], bounds, rest[1], moves)
            gaps += np.bincount(words.codes[part], gap, len(names))
            more += changes
        more /= total
        gain = np.bincount(feature_of, gaps[word_of], len(index)) / total - penalty * weights
        slope += gain**2
        rest_slope += more**2
        weights += rate * gain / np.sqrt(slope)
        rest += rate * more / np.sqrt(rest_slope)
    kept = np.flatnonzero(np.abs(weights) > 1e-3)
    every = list(index)
    model = SpanModel({every[k]: float(weights[k]) for k in kept}, float(rest[0]), float(rest[1]), np.array([[0.0, rest[2]], [0.0, rest[3]]]))
    model.scale = _calibrate(_mass(model, words)[0], labels)
    return model


def _mass(model: SpanModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that a text has an offending word at all, and each word's chance of being one.

    Words with a chance under 5 % don't add up, or else long texts would
    look toxic for their length alone.
    """
    scores = model.emissions(words.distinct)[words.codes] if len(words.codes) else np.zeros(0)
    odds = np.clip(marginals(scores, words.bounds, model.start, model.moves)[0], -30, 30)
    none = np.concatenate([[0.0], np.cumsum(np.where(odds > -3, np.logaddexp(0, odds), 0.0))])
    total = np.maximum(none[words.bounds[1:]] - none[words.bounds[:-1]], 1e-12)  # -log of the chance of none
    return np.clip(np.where(total > 30, total, np.log(np.expm1(np.minimum(total, 30)))), -8, 30), 1 / (1 + np.exp(-odds))


def _calibrate(mass: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton steps, lightly held to (1, 0)."""
    x, w = np.column_stack([mass, np.ones(len(mass))]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2), x.T @ (toxic - p) - (w - [1.0, 0.0]))
        w = np.clip(w, [0.05, -20.0], [5.0, 20.0])
    return float(w[0]), float(w[1])


def _spans(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Offsets of offending words; neighbours make one span."""
    places = [m.span() for m in re.finditer(r"\S+", text)]
    out: list[dict[str, int]] = []
    for k in hits.tolist():
        if out and k and places[k - 1][1] == out[-1]["end"]:
            out[-1]["end"] = places[k][1]
        else:
            out.append({"start": places[k][0], "end": places[k][1]})
    return out


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_docs: int = 4000, max_chars: int = 10_000) -> SpanModel:
    """Fit on at most ``max_docs`` labelled texts of at most ``max_chars`` characters.

    These bounds limit what the driver holds.  The texts are those with the
    lowest hash of their id, so a rerun fits on the same ones.  Rows without a
    text or label are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & (F.length(text_col) <= max_chars))
    rows = rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("key"))
    # The highest key in use is found first, so that no texts but the chosen ones are moved.
    last = rows.select("key").orderBy("key").limit(max_docs).agg(F.max("key")).first()[0]
    rows = rows.where(F.col("key") <= F.lit(last)).orderBy("key", "text").limit(max_docs).collect()
    return fit_spans([r.text for r in rows], [r.label for r in rows])


def score_toxicity(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``score`` (0 to 1) of the whole text and ``spans`` of its offending words.

    Spans are (start, end) in code points, ends exclusive.  A null or empty text
    scores as one without offending words; repeated rows are scored each by
    itself; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        for batch in in_parts(batches):
            words = split_words(batch.column(1))
            mass, chances = _mass(fitted, words)
            scores = 1 / (1 + np.exp(-np.clip(fitted.scale[0] * mass + fitted.scale[1], -30, 30)))
            spans: list[list[dict[str, int]]] = [[] for _ in scores]
            hits = np.flatnonzero(chances >= 0.5)
            owner = np.searchsorted(words.bounds, hits, "right") - 1
            for row in np.unique(owner).tolist():
                spans[row] = _spans(batch.column(1)[row].as_py(), hits[owner == row] - words.bounds[row])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, span_type)], names=["id", "score", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, spans array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)
