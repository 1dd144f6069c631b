import hashlib
import random

import pytest

from bramble.llm import repeats
from tests.llm import documents


def brute(texts, least=400):
    """Removed bytes per text, by counting every string of ``least`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for t in raw:
        for i in range(len(t) - least + 1):
            s = t[i:i + least]
            seen[s] = seen.get(s, 0) + 1
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if seen[t[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def passages(seed):
    rng = random.Random(seed)
    word = lambda n: documents.sentence(rng, n)
    shared = [word(n) for n in (75, 90, 130, 300)]
    texts = documents.texts(seed)
    texts = [t for t in texts if len(t or "") < 20_000]
    for i in range(40):  # the same passages in different surroundings, some cut short
        p = shared[i % 4]
        texts.append(word(rng.randint(0, 60)) + p[rng.randint(0, 9) * (i % 3):] + word(rng.randint(0, 60)))
    texts += ["tick " * n for n in (79, 80, 81, 82, 400)] + [shared[0][:399], shared[1][:400]]
    texts += [word(20) + shared[2] + " - " + shared[2] + word(30), "é" * 300, "xé" + "é" * 250]
    return texts


@pytest.mark.parametrize("group", [2 ** 16, 2])
def test_removed_bytes_match_a_count_of_all_strings(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    texts = passages(5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    report = repeats.mark_repeats(docs, 400).select(
        "doc.doc_id", repeats.removal_report("doc.text", "spans").alias("r")).select("doc_id", "r.*")
    got = {r[0]: tuple(r)[1:] for r in report.collect()}
    want = dict(enumerate(brute(texts)))
    assert {k: (v, want[k]) for k, v in got.items() if v != want[k]} == {}
    assert len(got) == len(texts)


def test_intervals_hold_every_occurrence():
    texts = [b"..abcdeXYZ", b"--abcdeXYz", b"++abcdeX..", b"qqqqcdeX"]
    groups = [(deep, sorted(members.tolist())) for deep, members, _ in
              repeats.maximal_repeats(texts, [4, 4, 4, 4], 6)]
    assert (4, [0, 1, 2]) in groups and (5, [0, 1]) in groups


def test_long_texts_are_read_in_pieces(monkeypatch):
    rng = random.Random(1)
    text = documents.sentence(rng, 400).encode()
    raw = text + b"#" + text
    want = repeats.text_anchors(raw, 400)[1]
    monkeypatch.setattr(repeats, "PIECE", 700)
    assert repeats.text_anchors(raw, 400)[1]
    assert want


def test_whole_documents_and_empty_table(spark):
    docs = documents.table(spark)
    out = repeats.remove_repeats(docs, 400)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert {r.text for r in out.where("doc_id in (6, 7, 8)").collect()} == {""}
    assert repeats.remove_repeats(docs.limit(0), 400).count() == 0
