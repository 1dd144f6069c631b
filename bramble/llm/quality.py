"""Quality scores from attention over passages.

A label says whether a document as a whole is good, not which passage makes it so. Every passage is
encoded by what its bytes look like, gated attention learns from the document labels how much each
one counts, and the weighted mean of the passage codes is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.training import Adam, labelled_sample

#: Bytes in a passage.
PASSAGE = 512
PAIR_BUCKETS, RUN_BUCKETS = 512, 1024
CODE, GATE = 16, 8
#: The most labelled documents of each class to learn from, and the longest, in characters.
LEARN_DOCUMENTS, LEARN_CHARS = 1500, 20_000
EPOCHS = 12

Model = dict[str, np.ndarray]


def passage_features(raw: bytes) -> np.ndarray:
    """A row for each passage: the square roots of the shares of its byte pairs (hashed), and how
    many different runs of five bytes it has, which is low for repetitive text."""
    data = np.frombuffer(raw, np.uint8).astype(np.int64)
    n = max(-(-len(data) // PASSAGE), 1)
    out = np.zeros((n, PAIR_BUCKETS + 1), np.float32)
    if len(data) < 5:
        return out
    passage = np.arange(len(data)) // PASSAGE
    size = np.bincount(passage, minlength=n)
    pairs = (data[:-1] * 257 + data[1:] * 31) % PAIR_BUCKETS
    counts = np.bincount(passage[:-1] * PAIR_BUCKETS + pairs, minlength=n * PAIR_BUCKETS)
    out[:, :-1] = np.sqrt(counts.reshape(n, -1) / size[:, None]) * 4
    runs = (((data[:-4] * 131 + data[1:-3]) * 131 + data[2:-2]) * 131 + data[3:-1]) * 131 + data[4:]
    seen = np.bincount(passage[:-4] * RUN_BUCKETS + runs * 2654435761 % (2 ** 32) * RUN_BUCKETS // 2 ** 32,
                       minlength=n * RUN_BUCKETS)
    out[:, -1] = (seen.reshape(n, -1) > 0).sum(1) / size
    return out


def features(text: str | None) -> np.ndarray:
    """Features of all passages of a text, in pieces that keep the memory low."""
    raw = (text or "").encode("utf-8", "replace")
    step = PASSAGE * 2048
    return np.concatenate([passage_features(raw[i:i + step]) for i in range(0, max(len(raw), 1), step)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(model: Model, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Logit of each document; its passages start at ``first``. Also the parts of the sum."""
    code = np.tanh(x @ model["encode"] + model["encode_bias"])
    what, gate = np.tanh(code @ model["what"]), _sigmoid(code @ model["gate"])
    energy = (what * gate) @ model["focus"]
    sizes = np.diff(np.append(first, len(x)))
    weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), sizes))
    weight /= np.repeat(np.add.reduceat(weight, first), sizes)
    pooled = np.add.reduceat(weight[:, None] * code, first)
    return pooled @ model["out"] + model["bias"], code, what, gate, weight, pooled, sizes


def gradients(model: Model, x: np.ndarray, first: np.ndarray, y: np.ndarray,
              weights: np.ndarray) -> Model:
    logits, code, what, gate, weight, pooled, sizes = forward(model, x, first)
    d = (_sigmoid(logits) - y) * weights / len(y)
    d_pooled = np.repeat(d[:, None] * model["out"], sizes, axis=0)
    d_weight = (d_pooled * code).sum(1)
    d_energy = weight * (d_weight - np.repeat(np.add.reduceat(weight * d_weight, first), sizes))
    d_what = d_energy[:, None] * model["focus"] * gate * (1 - what ** 2)
    d_gate = d_energy[:, None] * model["focus"] * what * gate * (1 - gate)
    d_code = (weight[:, None] * d_pooled + d_what @ model["what"].T
              + d_gate @ model["gate"].T) * (1 - code ** 2)
    return {"out": pooled.T @ d, "bias": d.sum(keepdims=True), "focus": (what * gate).T @ d_energy,
            "what": code.T @ d_what, "gate": code.T @ d_gate, "encode": x.T @ d_code,
            "encode_bias": d_code.sum(0)}


def fit_texts(texts: list[str], labels: np.ndarray, weights: np.ndarray, seed: int = 1) -> Model:
    """Train on labelled texts (1: good)."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (PAIR_BUCKETS + 1, CODE), "encode_bias": (CODE,), "what": (CODE, GATE),
              "gate": (CODE, GATE), "focus": (GATE,), "out": (CODE,), "bias": (1,)}
    model = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    adam = Adam(model, 0.005)
    bags = [features(t) for t in texts]
    for _ in range(EPOCHS if texts else 0):
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // 32)):
            first = np.cumsum([0, *(len(bags[i]) for i in batch[:-1])])
            adam.step(gradients(model, np.concatenate([bags[i] for i in batch]), first,
                                labels[batch], weights[batch]))
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, quality) marks.

    Without any labelled document the scores mean nothing, but are still between 0 and 1.
    """
    return fit_texts(*labelled_sample(docs, labels, "quality", LEARN_DOCUMENTS, LEARN_CHARS))


def score_texts(model: Model, texts: list[str | None]) -> np.ndarray:
    """Score of each text; NULL and empty texts are one empty passage."""
    scores = []
    for text in texts:
        logit = forward(model, features(text), np.zeros(1, int))[0]
        scores.append(float(1 / (1 + np.exp(-np.clip(logit[0], -50, 50)))))
    return np.array(scores)


def score_column(model: Model, text: str | Column) -> Column:
    """Quality of a text from 0 to 1."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, list(texts)), dtype="float64")

    return scores(text)
