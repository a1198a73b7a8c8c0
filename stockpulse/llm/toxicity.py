"""Toxicity by subword-bag embeddings under a linear softmax.

A word is the average vector of itself and its character n-grams, so an unseen
misspelling shares most of its vector with the word it comes from.  A passage
is the average of its words and a linear softmax over it gives its class;
vectors and softmax are trained together.  A document is as toxic as its most
toxic passage, so one insult in a long text is not averaged away.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BUCKETS, WIDTH = 1 << 18, 8
#: Bytes in an n-gram; the blank before and after a word belongs to it.
SIZES = (3, 4, 5, 6, 7, 8)
#: Words in a passage; passages start every half of that.
PASSAGE = 16
#: ASCII characters but digits and letters separate words.
BLANKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class ToxicityModel(NamedTuple):
    #: each n-gram's vector projected on the softmax's toxic-minus-clean direction
    push: np.ndarray
    offset: float


def subwords(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of a blank-separated text and of the n-grams in them, and each one's word number."""
    a = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    blank = a == 32
    word = np.cumsum(blank) - 1  # a blank counts to the word after it
    until = np.cumsum(blank)
    starts = np.flatnonzero(blank)[:-1]
    place = np.arange(len(a) - 1) - np.repeat(starts, np.diff(np.flatnonzero(blank)))
    power = np.multiply.accumulate(np.full(int(place.max()) + 1, 1099511628211, np.uint64))
    whole = np.add.reduceat(a[:-1] * power[place], starts)
    buckets, owners = [(whole * np.uint64(11400714819323198485) >> np.uint64(46)).astype(np.int32)], [word[starts]]
    code = np.zeros(len(a), np.uint32)
    for n in range(1, max(SIZES) + 1):
        last = len(a) - n + 1
        if last <= 0:
            break
        code = code[:last] * np.uint32(16777619) ^ a[n - 1:]
        if n in SIZES:
            inner = until[n - 2:len(a) - 1] - until[:last] == 0  # no blank between the first and the last byte
            buckets.append((code[inner] * np.uint32(2654435761) >> np.uint32(14)).astype(np.int32))
            owners.append(word[:last][inner])
    return np.concatenate(buckets), np.concatenate(owners)


def plain_words(text: str | None) -> bytes:
    """The text's words in lower case, a word repeated in a row once."""
    words = (text or "").lower().encode().translate(BLANKS).split()
    return b" ".join([w for w, before in zip(words, [b"", *words]) if w != before])


def _passage_scores(score: np.ndarray) -> np.ndarray:
    """Average score of each passage of a text's word scores; the last one is as long as the others."""
    if len(score) <= PASSAGE:
        return score.mean(keepdims=True)
    starts = np.append(np.arange(0, len(score) - PASSAGE, PASSAGE // 2), len(score) - PASSAGE)
    total = np.concatenate([[0], np.cumsum(score)])
    return (total[starts + PASSAGE] - total[starts]) / PASSAGE


def _top_passage(score: np.ndarray) -> slice:
    if len(score) <= PASSAGE:
        return slice(0, len(score))
    best = int(_passage_scores(score).argmax())
    start = min(best * (PASSAGE // 2), len(score) - PASSAGE)
    return slice(start, start + PASSAGE)


def log_odds(text: str | None, model: ToxicityModel) -> float:
    """Log-odds of the most toxic passage of the whole text."""
    words = plain_words(text)
    if not words:
        return model.offset
    buckets, owner = subwords(words)
    count = np.bincount(owner)
    word = np.bincount(owner, model.push[buckets]) / np.maximum(count, 1)
    return float(_passage_scores(word).max() + model.offset)


def _known_subwords(words: list[bytes], texts_of: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(known, buckets, owner, size): buckets of n-grams that enough texts hold, and each word's number of n-grams.

    Goes through the words in parts, as most of their n-grams are rare and need not be kept.
    """
    parts, counts, size = range(0, len(words), 20_000), np.zeros(BUCKETS), np.ones(len(words))
    for at in parts:
        buckets, owner = subwords(b" ".join(words[at:at + 20_000]))
        counts += np.bincount(buckets, texts_of[at + owner], BUCKETS)
        size[at:at + 20_000] = np.bincount(owner)
    known, kept = counts >= least, []
    for at in parts:
        buckets, owner = subwords(b" ".join(words[at:at + 20_000]))
        order = np.argsort(owner[known[buckets]], kind="stable")
        kept.append((buckets[known[buckets]][order], (at + owner[known[buckets]][order]).astype(np.int32)))
    return known, np.concatenate([b for b, _ in kept]), np.concatenate([o for _, o in kept]), size


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts; a quarter of them first decides from which log-odds on a text is toxic.

    The cut is where precision and recall balance best on texts that the
    vectors were not trained on; the returned log-odds are zero there.
    Without texts of both classes every text gets the (smoothed) share of
    toxic ones.
    """
    aside = np.arange(len(texts)) % 4 == 0
    part = train([t for t, out in zip(texts, aside, strict=True) if not out], toxic[~aside])
    odds = np.array([log_odds(t, part) for t, out in zip(texts, aside, strict=True) if out])
    order = np.argsort(-odds)
    caught = np.cumsum(toxic[aside][order])
    model = train(texts, toxic)
    if not caught.any():
        return model
    best = int((2 * caught / (np.arange(1, len(order) + 1) + caught[-1])).argmax())
    cut = odds[order][best:best + 2].mean()
    return model._replace(offset=model.offset - float(cut))


def train(texts: list[str | None], toxic: np.ndarray, steps: int = 30, rate: float = 0.3,
        least: int = 8, seed: int = 1) -> ToxicityModel:
    """Train vectors and softmax together on labelled texts, by gradient steps on the cross-entropy.

    Vectors start along the n-grams' class log-count ratios.  Each text counts
    with its most toxic passage under the model so far, and both classes weigh
    the same.  N-grams of words that occur in fewer than ``least`` texts in sum keep a
    zero vector.  A step is scaled as a whole, so frequent n-grams lead.
    """
    rng, ids, docs = np.random.default_rng(seed), {}, []
    for text in texts:
        docs.append(np.array([ids.setdefault(w, len(ids)) for w in plain_words(text).split()], np.int64))
    used = np.array([len(d) > 0 for d in docs], bool)
    toxic = np.asarray(toxic, bool)
    if not ids or toxic[used].all() or not toxic[used].any():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    docs, toxic = [d for d in docs if len(d)], toxic[used]
    texts_of = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=len(ids))
    known, buckets, owner, size = _known_subwords(list(ids), texts_of, least)
    first = np.searchsorted(owner, np.arange(len(ids) + 1))
    kept = np.diff(first)
    seen = [np.bincount(np.concatenate([np.unique(d) for d, t in zip(docs, toxic, strict=True) if t == c]),
                        minlength=len(ids)) for c in (False, True)]
    parts = [slice(at, at + (1 << 20)) for at in range(0, len(buckets) + 1, 1 << 20)]  # bounds the arrays made on the way
    clean, bad = (1 + sum(np.bincount(buckets[p], n[owner[p]], BUCKETS) for p in parts) for n in seen)
    ratio = np.log(bad / bad.sum()) - np.log(clean / clean.sum())
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    vectors[:, 0] += ratio
    params = [vectors * known[:, None], np.eye(WIDTH, 2)[:, ::-1] * 4 + rng.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)]
    moment = [np.zeros_like(p) for p in params]
    target = np.c_[~toxic, toxic].astype(float)
    bags = []
    for step in range(1, steps + 1):
        vectors, softmax, bias = params
        if step % 5 == 1:
            push = vectors @ (softmax[:, 1] - softmax[:, 0])
            score = sum(np.bincount(owner[p], push[buckets[p]], len(ids)) for p in parts) / size
            bags = [d[_top_passage(score[d])] for d in docs]
        flat, length = np.concatenate(bags), np.array([len(b) for b in bags])
        bag = np.repeat(np.arange(len(bags)), length)
        word, at = np.unique(flat, return_inverse=True)
        grams = kept[word]
        position = np.repeat(first[word] - np.concatenate([[0], np.cumsum(grams)[:-1]]), grams) + np.arange(grams.sum())
        of_word, gram = np.repeat(np.arange(len(word)), grams), buckets[position]
        mean = np.stack([np.bincount(of_word, vectors[gram, k], len(word)) for k in range(WIDTH)], 1) / size[word, None]
        text = np.stack([np.bincount(bag, mean[at, k], len(bags)) for k in range(WIDTH)], 1) / length[:, None]
        logit = text @ softmax + bias
        odds = np.exp(logit - logit.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) * weight[:, None]
        to_text = (error @ softmax.T) / length[:, None]
        to_word = np.stack([np.bincount(at, to_text[bag, k], len(word)) for k in range(WIDTH)], 1) / size[word, None]
        slopes = [np.stack([np.bincount(gram, to_word[of_word, k], BUCKETS) for k in range(WIDTH)], 1),
                  text.T @ error, error.sum(0)]
        for p, m, g in zip(params, moment, slopes, strict=True):
            m *= 0.8
            m += g
            p -= rate * (1 - step / (steps + 1)) * m / max(np.abs(m).max(), 1e-12)
    vectors, softmax, bias = params
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))
