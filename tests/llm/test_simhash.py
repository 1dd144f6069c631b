import re

import pytest
import xxhash

from bramble.llm import simhash
from tests.llm import documents


def brute_fingerprint(text, k=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints, distance=4):
    """Smallest id reachable, per position of ``prints`` (id, fingerprint)."""
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance:
                group[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(prints):
        if doc is not None:
            ids[root(i)] = min(ids.get(root(i), doc), doc)
    return [ids.get(root(i)) for i in range(len(prints))]


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    for text in documents.texts():
        assert simhash.fingerprint(text, 4) % 2 ** 64 == brute_fingerprint(text)


def test_groups_match_all_pairs(spark):
    docs = documents.table(spark)
    got = simhash.near_duplicate_groups(docs, 4, 4).collect()
    assert len(got) == docs.count()
    rows = [(r.doc_id, r.fingerprint % 2 ** 64) for r in got]
    assert [r.component_id for r in got] == brute_groups(rows)


@pytest.mark.parametrize("block", [8, 4096])
def test_links_find_every_pair_in_reach(spark, monkeypatch, block):
    import random
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(200)}
    dense = rng.getrandbits(64)
    for _ in range(150):  # many fingerprints around one, and a chain that leads away from it
        prints.add(dense ^ (1 << rng.randrange(12)) ^ (1 << rng.randrange(12)))
    for step in range(0, 60, 4):
        dense ^= 0b1111 << step
        prints.add(dense)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    df = spark.createDataFrame([(simhash._signed(p),) for _, p in rows], "fingerprint long")
    from bramble.llm.components import connected_components
    roots = {r.node: r.root for r in connected_components(simhash.near_links(df, 4)).collect()}
    want = brute_groups(rows)
    got = [roots.get(simhash._signed(p), simhash._signed(p)) for _, p in rows]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_one_document_of_each_group_stays(spark):
    docs = documents.table(spark)
    groups = simhash.near_duplicate_groups(docs, 4, 4).collect()
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        {r.component_id for r in groups if r.component_id is not None})


def test_unrelated_documents_with_missing_or_equal_ids_stay(spark):
    import random
    rng = random.Random(5)
    text = [documents.sentence(rng, 40) for _ in range(9)]
    rows = [(None, t) for t in text[:4]] + [(None, text[0])] + [(1, t) for t in text[4:7]]
    rows += [(2, text[4]), (3, text[7]), (None, text[7]), (3, text[8]), (3, text[8])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4)
    want = [(None, t) for t in text[:4]] + [(1, t) for t in text[4:7]] + [(3, t) for t in text[7:]]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_empty_table(spark):
    docs = documents.table(spark).limit(0)
    assert simhash.near_duplicate_groups(docs, 4, 4).count() == 0
    assert simhash.drop_near_duplicates(docs, 4, 4).count() == 0
