import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bramble.llm import phrases
from tests.llm import documents


def brute_collocations(rows, longest, least, share, best):
    counts = defaultdict(Counter)
    for r in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            for n in range(1, longest + 2):
                for i in range(len(words) - n + 1):
                    counts[r.lang or "und"][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if 2 <= len(p) <= longest and c >= least}
        inside = Counter()
        for p, c in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], c)
        found = []
        for p, a in candidates.items():
            if 100 * inside[p] >= share * a:
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s)
                for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], start=1)]
    return sorted(out)


def table(spark):
    """Documents of few words in two languages, with punctuation and odd rows; made up."""
    rng = np.random.default_rng(3)
    words = ["The", "the", "a", "ÉTÉ", "été", "数据", "x1", "of", "\x1cb", "New", "york", "city"]
    weights = np.arange(len(words), 0, -1) / 78
    rows = []
    for i in range(150):
        text = " ".join(rng.choice(words, 30, p=weights)) + rng.choice([", ", ".\n", "\t", "\r\n"])
        rows.append((i, text * int(rng.integers(1, 4)) + "New York  City", ["en", "fr", None][i % 3]))
    own = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return own.unionByName(documents.table(spark).select("doc_id", "text", "lang"))


@pytest.mark.parametrize("longest,least,share,best", [(3, 10, 50, 2000), (4, 3, 80, 25)])
def test_brute_force(spark, longest, least, share, best):
    docs = table(spark).repartition(5)
    got = phrases.collocations(docs, longest, least, share, best).collect()
    want = brute_collocations(docs.collect(), longest, least, share, best)
    assert want and sorted(map(tuple, got)) == want


def test_words_without_number_and_small_chunks(spark, monkeypatch):
    docs = table(spark)
    want = sorted(map(tuple, phrases.collocations(docs).collect()))
    monkeypatch.setattr(phrases, "NUMBERED", 4)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == want


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    first = np.minimum(rng.geometric(0.002, 800_000), 5000).astype(np.int64)
    second = np.minimum(rng.geometric(0.002, 800_000), 5000).astype(np.int64)
    got = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, phrases.count_pairs(first, second)))}
    assert got == Counter(zip(first.tolist(), second.tolist()))


def test_chunks_keep_all_words(monkeypatch):
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["en", "de", "en", "en"]), pa.array([b"A b. C", b"d", None, b"e"])], ["lang", "text"])
    monkeypatch.setattr(phrases, "CHUNK", 5)
    words = defaultdict(list)
    for lang, part in phrases.chunks(iter([batch])):
        words[lang] += [w for w in part.to_pylist() if w != b"."]
    assert words == {"en": [b"a", b"b", b"c", b"e"], "de": [b"d"]}


def test_nothing_frequent(spark):
    docs = documents.table(spark)
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
