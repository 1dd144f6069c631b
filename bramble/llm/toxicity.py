"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

A text is read in overlapping windows of words. The input of a word is the vector of the word itself
beside the mean vector of its character trigrams, so spellings that were never seen still say
something. Two gated recurrent passes, one in each direction, are pooled by attention into the
score of a window; a text is as toxic as its worst window.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.training import Adam, labelled_sample

#: Words in a window, and from the start of one to the start of the next.
WINDOW, STRIDE = 32, 24
HIDDEN, DIMENSIONS = 8, 8
WORD_ROWS, TRIGRAM_ROWS = 2 ** 15, 2 ** 12
#: The most labelled documents of each class to learn from, and the longest, in characters.
LEARN_DOCUMENTS, LEARN_CHARS = 1500, 4000
#: Passes over them, or more if that makes fewer steps than this.
EPOCHS, STEPS, BATCH = 3, 200, 64
#: Words whose vectors one task remembers.
REMEMBERED = 200_000
WORD = re.compile(r"[^\W_]+")

Model = dict[str, np.ndarray]


def vector_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the vectors of words stand: a row for each word, the rows of all their character
    trigrams, and the number of trigrams of each word."""
    raw = [f"<{w}>".encode("utf-8", "replace") for w in words]
    rows = np.array([zlib.crc32(r) for r in raw], np.int64) % WORD_ROWS
    sizes = np.array([len(r) for r in raw], np.int64) - 2
    text = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
    starts = np.arange(sizes.sum()) + np.repeat(2 * np.arange(len(raw)), sizes)
    return rows, (text[starts] * 961 + text[starts + 1] * 31 + text[starts + 2]) % TRIGRAM_ROWS, sizes


def word_vectors(model: Model, rows: np.ndarray, trigrams: np.ndarray,
                 sizes: np.ndarray) -> np.ndarray:
    """The vector of each word beside the mean vector of its trigrams."""
    starts = np.cumsum(sizes) - sizes
    mean = np.add.reduceat(model["trigrams"][trigrams], starts) / sizes[:, None]
    return np.concatenate([model["words"][rows], mean], axis=1).astype(np.float32)


def windows(n: int) -> np.ndarray:
    """Positions of the words of each window (windows x WINDOW); positions past the end are n."""
    starts = np.arange(0, max(n - (WINDOW - STRIDE), 1), STRIDE)
    return np.minimum(starts[:, None] + np.arange(WINDOW), n)


def new_model(seed: int) -> Model:
    rng = np.random.default_rng(seed)
    init = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = {"words": init(WORD_ROWS, DIMENSIONS, scale=0.1),
             "trigrams": init(TRIGRAM_ROWS, DIMENSIONS, scale=0.3),
             "attend": init(2 * HIDDEN, HIDDEN, scale=0.3), "focus": init(HIDDEN, scale=0.3),
             "out": init(2 * HIDDEN, scale=0.3), "bias": np.full(1, -3, np.float32)}
    for way in "fb":
        model |= {f"{way}_in": init(2 * DIMENSIONS, 3 * HIDDEN, scale=0.3),
                  f"{way}_state": init(HIDDEN, 3 * HIDDEN, scale=0.3),
                  f"{way}_gate": np.zeros(3 * HIDDEN, np.float32)}
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(model: Model, way: str, gates: np.ndarray, at: np.ndarray, real: np.ndarray,
         steps: list | None = None) -> np.ndarray:
    """States of one recurrent pass (WINDOW x windows x HIDDEN).

    ``gates`` holds the input of each distinct word and ``at`` the word of each place. Padding
    leaves the state as it is. ``steps`` collects what the gradients need.
    """
    state = np.zeros((at.shape[1], HIDDEN), np.float32)
    states = np.empty((WINDOW, *state.shape), np.float32)
    u = model[f"{way}_state"]
    for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
        x, s = gates[at[t]], state @ u
        both = _sigmoid(x[:, :2 * HIDDEN] + s[:, :2 * HIDDEN])
        reset, keep = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * s[:, 2 * HIDDEN:])
        if steps is not None:
            steps.append((t, state, s[:, 2 * HIDDEN:], reset, keep, new))
        state = np.where(real[t][:, None], new + keep * (state - new), state)
        states[t] = state
    return states


def pool(model: Model, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
    """Logit of each window from its attention-weighted states, and the parts it is made of."""
    hidden = np.tanh(states @ model["attend"])
    energy = np.where(real, hidden @ model["focus"], -1e9)
    weight = np.exp(energy - energy.max(0))
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * states).sum(0)
    return pooled @ model["out"] + model["bias"], hidden, weight, pooled


def gradients(model: Model, vectors: np.ndarray, at: np.ndarray, real: np.ndarray,
              wanted) -> tuple[Model, np.ndarray]:
    """Gradients of the parameters and of the word vectors. ``wanted`` turns the logits into the
    gradient of the loss with respect to them."""
    steps = {"f": [], "b": []}
    states = np.concatenate([read(model, way, vectors @ model[f"{way}_in"] + model[f"{way}_gate"],
                                  at, real, steps[way]) for way in "fb"], axis=2)
    logits, hidden, weight, pooled = pool(model, states, real)
    d = wanted(logits).astype(np.float32)
    grads = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
    d_pooled = d[:, None] * model["out"]
    d_weight = (states * d_pooled).sum(2)
    d_energy = weight * (d_weight - (weight * d_weight).sum(0))
    d_hidden = d_energy[:, :, None] * model["focus"] * (1 - hidden ** 2)
    grads["focus"] = np.einsum("tbh,tb->h", hidden, d_energy)
    grads["attend"] = np.einsum("tbs,tbh->sh", states, d_hidden, optimize=True)
    d_states = weight[:, :, None] * d_pooled + d_hidden @ model["attend"].T
    d_vectors = np.zeros_like(vectors)
    order = np.argsort(at, axis=None, kind="stable")  # every word stands somewhere
    first = np.searchsorted(at.ravel()[order], np.arange(len(vectors)))
    for k, way in enumerate("fb"):
        u, carried = model[f"{way}_state"], np.zeros((at.shape[1], HIDDEN), np.float32)
        d_inputs = np.empty((*at.shape, 3 * HIDDEN), np.float32)
        d_u = np.zeros_like(u)
        for t, before, s_new, reset, keep, new in reversed(steps[way]):
            d_state = carried + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
            live = d_state * real[t][:, None]
            a_new = live * (1 - keep) * (1 - new ** 2)
            a_keep = live * (before - new) * keep * (1 - keep)
            a_reset = a_new * s_new * reset * (1 - reset)
            d_s = np.concatenate([a_reset, a_keep, a_new * reset], axis=1)
            carried = d_state - live + live * keep + d_s @ u.T
            d_u += before.T @ d_s
            d_inputs[t] = np.concatenate([a_reset, a_keep, a_new], axis=1)
        d_gates = np.add.reduceat(d_inputs.reshape(-1, 3 * HIDDEN)[order], first)
        grads[f"{way}_state"], grads[f"{way}_gate"] = d_u, d_gates.sum(0)
        grads[f"{way}_in"] = vectors.T @ d_gates
        d_vectors += d_gates @ model[f"{way}_in"].T
    return grads, d_vectors


def fit_texts(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 1) -> Model:
    """Train on labelled texts. A text is toxic if any of its windows is."""
    model, rng = new_model(seed), np.random.default_rng(seed)
    if not len(texts):
        return model
    adam = Adam(model, 0.01)
    split = [WORD.findall(t.lower()) for t in texts]
    names = ["", *sorted({w for words in split for w in words})]
    known = {w: i for i, w in enumerate(names)}
    # a word of one or two texts would only mark these texts, so it is known by its trigrams alone
    texts_with = Counter(w for words in split for w in set(words))
    common = np.array([texts_with[w] > 2 for w in names])
    ids = [np.array([known[w] for w in words] + [0]) for words in split]
    batches = -(-len(texts) // BATCH)
    for _ in range(max(EPOCHS, -(-STEPS // batches))):
        for batch in np.array_split(rng.permutation(len(texts)), batches):
            places = [ids[i][windows(len(ids[i]) - 1)] for i in batch]
            owner = np.repeat(np.arange(len(batch)), [len(p) for p in places])
            used, at = np.unique(np.concatenate(places).T, return_inverse=True)
            at = at.reshape(WINDOW, -1)
            rows, trigrams, sizes = vector_rows([names[w] or "-" for w in used])
            vectors = word_vectors(model, rows, trigrams, sizes)

            def wanted(logits: np.ndarray) -> np.ndarray:
                # a text is clean if every window is: the chances multiply
                clean = np.bincount(owner, np.logaddexp(0, logits), len(batch)) + 1e-6
                slope = np.where(labels[batch] == 1, -1 / np.expm1(clean), 1) * weights[batch]
                return np.clip(slope, -20, 20)[owner] * _sigmoid(logits) / len(batch)

            grads, d = gradients(model, vectors, at, used[at] > 0, wanted)
            grads["words"], grads["trigrams"] = (np.zeros_like(model[k]) for k in ("words", "trigrams"))
            np.add.at(grads["words"], rows[common[used]], d[common[used], :DIMENSIONS])
            np.add.at(grads["trigrams"], trigrams,
                      np.repeat(d[:, DIMENSIONS:] / sizes[:, None], sizes, axis=0))
            adam.step(grads)
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, toxic) marks.

    Without any labelled document every text gets the same low score.
    """
    return fit_texts(*labelled_sample(docs, labels, "toxic", LEARN_DOCUMENTS, LEARN_CHARS))


class Scorer:
    """Scores texts in batches and remembers the network's input for common words."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.gates = np.zeros((REMEMBERED, 6 * HIDDEN), np.float32)

    def learn(self, words: list[str]) -> None:
        model, vectors = self.model, word_vectors(self.model, *vector_rows(words))
        gates = np.concatenate([vectors @ model[f"{w}_in"] + model[f"{w}_gate"] for w in "fb"], 1)
        end = len(self.known) + 1
        while end + len(words) > len(self.gates):
            self.gates = np.concatenate([self.gates, np.zeros_like(self.gates)])
        self.known |= {w: end + i for i, w in enumerate(words)}
        self.gates[end:end + len(words)] = gates

    def logits(self, ids: np.ndarray) -> np.ndarray:
        """Logit of each window, from word ids (windows x WINDOW)."""
        at, real = ids.T, ids.T > 0
        half = 3 * HIDDEN
        states = np.concatenate([read(self.model, way, self.gates[:, k * half:(k + 1) * half], at,
                                      real) for k, way in enumerate("fb")], axis=2)
        return pool(self.model, states, real)[0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text; NULL and texts without words are scored as one empty window."""
        worst = np.full(len(texts), -np.inf)
        places, owners, waiting = [], [], 0
        for i, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            for at in range(0, max(len(words), 1), 2048 * STRIDE):
                part = words[at:at + 2048 * STRIDE + WINDOW - STRIDE]
                new = [w for w in dict.fromkeys(part) if w not in self.known]
                if new:
                    self.learn(new)
                ids = np.array([self.known[w] for w in part] + [0])[windows(len(part))]
                places.append(ids)
                owners.append(np.full(len(ids), i))
                waiting += len(ids)
                if waiting >= 2048 or len(self.known) > REMEMBERED:
                    np.maximum.at(worst, np.concatenate(owners), self.logits(np.concatenate(places)))
                    places, owners, waiting = [], [], 0
                    if len(self.known) > REMEMBERED:
                        self.forget()
        if places:
            np.maximum.at(worst, np.concatenate(owners), self.logits(np.concatenate(places)))
        return 1 / (1 + np.exp(-worst))


def score_column(model: Model, text: str | Column) -> Column:
    """Toxicity of a text from 0 to 1."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series(scorer.score(list(texts)))

    return scores(text)
