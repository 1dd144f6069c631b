from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bramble.llm import mixing
from tests.llm import documents


def brute_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        whole = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / whole > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else left * weight[s] / whole
        left -= sum(most * sizes[s] for s in over)
        free -= over or free
    return target


def test_targets_and_takes(spark):
    docs = documents.table(spark)
    mixed = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2, mixing.word_count("text"))
    rows = mixed.select("doc.*", F.col("size").alias("words"), "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.words == len((r.text or "").encode().split())
        assert 0 <= r.taken <= 2 * r.words
        sizes[r.source] += r.words
        taken[r.source] += r.taken
    want = brute_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 3 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), (3, 1, 2), 1.5, 2, mixing.word_count("text"))
    key = lambda rows: sorted((str(r[0].doc_id), r.taken) for r in rows)
    assert key(again.collect()) == key(mixed.collect())


def test_mixed_documents_are_whole_and_near_their_targets(spark):
    docs = documents.table(spark)
    out = mixing.mixed_documents(docs, (3, 1, 2), 1.5, 2)
    assert out.columns == docs.columns
    words = lambda r: len((r.text or "").encode().split())
    given, taken = Counter(docs.collect()), Counter(out.collect())
    assert not taken.keys() - given.keys()
    assert all(n <= 2 * given[r] for r, n in taken.items())
    sizes, got, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += words(r)
        longest[r.source] = max(longest[r.source], words(r))
    for r in out.collect():
        got[r.source] += words(r)
    want = brute_targets(sizes, (3, 1, 2), 1.5, 2)
    assert all(abs(got[s] - want[s]) <= longest[s] / 2 + 3 for s in sizes)


def test_empty_table_and_texts_without_words(spark):
    docs = documents.table(spark)
    assert mixing.mixed_documents(docs.limit(0), (3, 1, 2), 1.5, 2).count() == 0
    blank = docs.withColumn("text", F.lit(" "))
    assert mixing.mixed_documents(blank, (3, 1, 2), 1.5, 2).count() == docs.count()
