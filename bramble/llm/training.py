"""What the text classifiers share: a bounded sample of labelled documents and Adam steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels (0 or 1) and weights of at most ``per_class`` documents of each class.

    Documents of more than ``max_chars`` characters are no good examples, since their label says
    little about any one passage, and are left out of the sample. The weights restore the share
    that each class has among all labelled documents. The same rows give the same sample.
    """
    labels = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    # the ids are drawn first, with some to spare for long documents, so few texts are moved
    order = F.xxhash64("doc_id")
    drawn = stored(labels.withColumn("n", F.row_number().over(
        Window.partitionBy("label", F.pmod(order, F.lit(16))).orderBy(order, "doc_id")))
        .where(F.col("n") <= per_class // 8 + 1).select("doc_id", "label"), "drawn-labels")
    texts = (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
             .join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]))
    rows = [r for c in (0, 1) for r in texts.where(F.col("label") == c)
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()]
    y = np.array([r["label"] for r in rows], np.float64)
    weights = np.ones(len(rows))
    for c in (0, 1):
        if (y == c).any():
            weights[y == c] = counts[c] / sum(counts.values()) * len(rows) / (y == c).sum()
    return [r["text"] for r in rows], y, weights


class Adam:
    """Gradient steps with running moments for a dictionary of arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float) -> None:
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.t) / (1 - 0.9 ** self.t)
        for k, g in grads.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.params[k] -= (scale * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)).astype(
                self.params[k].dtype)
