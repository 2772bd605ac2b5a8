"""Document quality as a Bradley-Terry score.

In the Bradley-Terry model the better of two documents wins with probability
``sigmoid(score(a) - score(b))``.  Every good document meets every bad one; scores are
linear in features of the text, so the weights are those of a logistic regression
on feature differences.  The cut between good and bad is the score below which as
many labelled documents lie as are bad, and scores are scaled so that this cut lies
at ``CUT``.

All labelled documents are learned from.  Their pairs aren't listed: how likely a
document loses depends only on its own score and on how many opponents have which
score.  So tasks add up their documents by score, in steps of ``STEP``, and only
these sums reach the driver.

A null text counts as empty; an empty text has a score as well.  Labels that are
null or of unknown documents are passed over.  Without both kinds of labels
every document scores ``CUT``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.quality_rules import measure
from ledgerloom.sources.store import stored

CUT = 0.7
#: Scores are added up in so many steps of this width.
STEP, STEPS = 1 / 8, 1024
#: Weight of the penalty that keeps weights finite when features tell all pairs apart.
RIDGE = 1e-3
#: Character classes whose share of the text is a feature.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&", b"|<>{}[]=_/\\@+", b"\n", b" \t")


def features(text: bytes) -> np.ndarray:
    """Counts and shares that describe how a text is made."""
    n_words, chars, symbols, copies, repeats, lines = measure(text)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [seen[list(x)].sum() / (len(text) + 1) for x in CLASSES]
    words = n_words + 1
    distinct = len(set(text.split())) / words
    rates = [chars / words, symbols / words, copies / (lines + 1), repeats / words, n_words / (lines + 1), distinct * np.log(words)]
    found = np.array([np.log(words), *shares, *np.log1p(rates), n_words < 30, n_words < 10])
    return np.r_[found, np.sqrt(np.abs(found[1:15]))]


WIDTH = len(features(b""))


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(x.as_py() or b"").tolist() for x in texts], pa.list_(pa.float64()))


def measured(text: str = "text") -> Column:
    """The features of a text, as an array."""
    return F.arrow_udf(_features, "array<double>")(F.col(text).cast("binary"))


def _matrix(found: pa.Array) -> np.ndarray:
    return found.flatten().to_numpy(zero_copy_only=False).reshape(len(found), WIDTH)


def _totals(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all rows of what ``part`` finds in some of them (their features,
    and which are good)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], names=["place", "value"])

    found = rows.select("features", "good").mapInArrow(add, "place long, value double")
    total = np.zeros(shape)
    for place, value in found.groupBy("place").agg(F.sum("value")).collect():
        total.flat[place] = value
    return total


def _standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x - mean) / scale, -8, 8)


def _steps(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores // STEP + STEPS // 2, 0, STEPS - 1).astype(np.int64)


def _weights(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, rounds: int) -> np.ndarray:
    """Newton's method on the mean log likelihood of all pairs."""
    weights = np.zeros(WIDTH)
    for _ in range(rounds):

        def by_score(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x, total = _standard(x, mean, scale), np.zeros((2, STEPS, WIDTH + 1))
            np.add.at(total, (good.astype(np.int64), _steps(x @ weights)), np.c_[x, np.ones(len(x))])
            return total

        bad, good = _totals(rows, by_score, (2, STEPS, WIDTH + 1))
        (y, m), (x, n) = ((side[:, :-1], side[:, -1]) for side in (bad, good))
        gap = (x @ weights / np.maximum(n, 1))[:, None] - y @ weights / np.maximum(m, 1)
        lost = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
        even, pairs = lost * (1 - lost), n.sum() * m.sum()
        share = np.array([n @ even, even @ m]) / pairs

        def squares(x: np.ndarray, good: np.ndarray, weights: np.ndarray = weights, share: np.ndarray = share) -> np.ndarray:
            x = _standard(x, mean, scale)
            return (x.T * share[good.astype(np.int64), _steps(x @ weights)]) @ x

        cross = x.T @ even @ y / pairs
        slope = ((lost @ m) @ x - (n @ lost) @ y) / pairs - RIDGE * weights
        bend = _totals(rows, squares, (WIDTH, WIDTH)) - cross - cross.T + RIDGE * np.eye(WIDTH)
        change = np.linalg.solve(bend, slope)
        weights = weights + change
        if np.abs(change).max() < 1e-3:
            break
    return weights


def _score_at(rows: DataFrame, rank: int, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> float:
    """The score with ``rank`` lower ones, narrowed down by counting."""
    low, cells = -8 * np.abs(weights).sum() - 1, 1 << 16
    width = -2 * low / cells
    for _ in range(2):

        def count(x: np.ndarray, good: np.ndarray, low: float = low, width: float = width) -> np.ndarray:
            cell = np.floor((_standard(x, mean, scale) @ weights - low) / width)
            return np.bincount(np.clip(cell, -1, cells).astype(np.int64) + 1, minlength=cells + 2)

        upto = np.cumsum(_totals(rows, count, (cells + 2,)))
        cell = int(np.searchsorted(upto, rank, side="right")) - 1
        low, width = low + cell * width, width / cells
    return low


def fit(rows: DataFrame, rounds: int = 40) -> dict[str, np.ndarray] | None:
    """Weights and cut from ``features, good`` of all labelled documents; none unless
    there are both good and bad ones."""
    sums = _totals(rows, lambda x, good: np.r_[x.sum(axis=0), (x * x).sum(axis=0), len(x), good.sum()], (2 * WIDTH + 2,))
    count, n_good = int(sums[-2]), int(sums[-1])
    if not 0 < n_good < count:
        return None
    mean = sums[:WIDTH] / count
    scale = np.sqrt(np.maximum(sums[WIDTH:-2] / count - mean**2, 0)) + 1e-9
    weights = _weights(rows, mean, scale, rounds)
    return {"mean": mean, "scale": scale, "weights": weights, "cut": _score_at(rows, count - n_good, mean, scale, weights)}


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality") -> Column:
    """A column for ``docs``, which hold ``measured`` texts as ``features``: quality
    from 0 to 1.

    ``labels`` (id and a 0/1 label) are the only labels learned from.
    """
    known = docs.select(id_col, "features").join(labels.where(F.col(label).isNotNull()).select(id_col, label), id_col)
    model = fit(stored(known.select("features", (F.col(label) == 1).alias("good")), "labelled-features"))

    def rate(found: pa.Array) -> pa.Array:
        if model is None or not len(found):
            return pa.array([CUT] * len(found), pa.float64())
        raw = _standard(_matrix(found), model["mean"], model["scale"]) @ model["weights"] - model["cut"]
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -500, 500)) * (1 - CUT) / CUT))

    return F.arrow_udf(rate, "double")("features")
