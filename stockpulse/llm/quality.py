"""Text quality by naive Bayes support vectors.

A text is the set of its n-grams: one to three bytes, and runs of a repeated
word.  Each n-gram is scaled by the log-count ratio of the two classes, and a
linear hinge-loss model on these scaled indicators is fitted by dual
coordinate descent (Wang and Manning, 2012).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Slots for the n-grams: 256 bytes, 65,536 pairs, hashed triples, word runs of 2, 4, 8, ... times.
PAIRS, TRIPLES, RUNS = 256, 256 + 65_536, 256 + 65_536 + (1 << 18)
SLOTS = RUNS + 32


class QualityModel(NamedTuple):
    #: weight of each n-gram's indicator before length scaling, and its ratio
    weight: np.ndarray
    ratio: np.ndarray
    #: margin to probability
    slope: float
    offset: float


def ngrams(text: str | None) -> np.ndarray:
    """Sorted slots of the distinct n-grams of the whole text; none for null or empty."""
    raw = (text or "").encode()
    if not raw:
        return np.zeros(0, np.int32)
    seen = np.zeros(SLOTS, bool)
    a = np.frombuffer(raw, np.uint8).astype(np.int32)
    seen[a] = True
    pair = a[:-1] << 8 | a[1:]
    seen[PAIRS + pair] = True
    triple = (pair[:-1].astype(np.uint32) << 8 | a[2:].astype(np.uint32)) * np.uint32(2654435761)
    seen[TRIPLES + (triple >> np.uint32(14)).astype(np.int32)] = True
    words = raw.split()
    if words:
        changes = np.flatnonzero([x != y for x, y in zip(words, words[1:])])
        longest = np.diff(np.concatenate([[-1], changes, [len(words) - 1]])).max()
        seen[RUNS:RUNS + int(longest).bit_length() - 1] = True
        # Quarters of the words that repeat the one before them.
        repeats = 4 * (len(words) - 1 - len(changes)) // len(words)
        seen[RUNS + 28:RUNS + 28 + repeats] = True
    return np.flatnonzero(seen).astype(np.int32)


def _margins(rows: list[np.ndarray], weight: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Scaled indicators have length one, so long texts do not outweigh short ones."""
    return np.array([weight[r] @ ratio[r] / max(np.sqrt(ratio[r] @ ratio[r]), 1e-9) for r in rows])


def _hinge(rows: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray, cost: float, passes: int,
           seed: int) -> np.ndarray:
    """Weights that minimise squared length plus ``cost`` times the hinge loss, by dual coordinate descent."""
    rng, weight, dual = np.random.default_rng(seed), np.zeros(SLOTS), np.zeros(len(rows))
    values = [ratio[r] / max(np.sqrt(ratio[r] @ ratio[r]), 1e-9) for r in rows]
    share = np.where(sign > 0, (sign > 0).mean(), (sign < 0).mean())
    most = cost * 0.5 / np.maximum(share, 1e-9)  # both classes weigh the same
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            if not len(rows[i]):
                continue
            slack = 1 - sign[i] * (weight[rows[i]] @ values[i])
            new = min(max(dual[i] + slack, 0.0), most[i])
            if new != dual[i]:
                weight[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                moved, dual[i] = max(moved, abs(new - dual[i])), new
        if moved < 1e-3:
            break
    return weight


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the share of good texts (Newton's method)."""
    x, theta = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * theta)
        theta -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def log_odds(text: str | None, model: QualityModel) -> float:
    """Log-odds that the whole text is good; an empty one gets the model's offset."""
    return float(model.slope * _margins([ngrams(text)], model.weight, model.ratio)[0] + model.offset)


def fit(texts: list[str | None], good: np.ndarray, cost: float = 1.0, passes: int = 20, seed: int = 1) -> QualityModel:
    """Fit on texts and their labels; probabilities come from margins of texts left out of the fit.

    Without texts of both classes every text gets the (smoothed) share of good ones.
    """
    if good.all() or not good.any():
        odds = np.log((good.sum() + 1) / ((~good).sum() + 1))
        return QualityModel(np.zeros(SLOTS), np.zeros(SLOTS), 0.0, float(odds))
    rows, sign = [ngrams(text) for text in texts], np.where(good, 1.0, -1.0)

    def train(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = np.ones((2, SLOTS))
        for i in chosen:
            count[int(good[i]), rows[i]] += 1
        ratio = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
        return _hinge([rows[i] for i in chosen], sign[chosen], ratio, cost, passes, seed), ratio

    everything, margin = np.arange(len(rows)), np.zeros(len(rows))
    for fold in range(3):
        out = everything % 3 == fold
        if out.any() and not out.all():
            margin[out] = _margins([rows[i] for i in everything[out]], *train(everything[~out]))
    return QualityModel(*train(everything), *_calibrate(margin, good))
