import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from bramble.llm import packing
from tests.llm import documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole():
    """Another implementation of the same tokenizer, used on whole texts."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_whole_texts(tokenizer, whole):
    rng = random.Random(5)
    alphabet = list("abcXYZ019.,'-é数🙂") + [" "] * 6 + ["  ", "\n", "\t", "\r", "\x1c", "\x1f", "\x85", "\xa0",
                                                        " ", "　", "'s", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(4000)]
    texts += [t for t in documents.texts() if t]
    words = packing.WordIds(tokenizer)
    for text in texts:
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == want, repr(text)


def test_few_kept_words(tokenizer, whole, monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 3)
    words = packing.WordIds(tokenizer)
    for text in ("one two three", "two three four five six", "one one seven"):
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == whole.encode(text).ids


def brute_best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - n)
    return gaps


@pytest.mark.parametrize("capacity,seed", [(10, 1), (64, 2), (64, 3), (2048, 4)])
def test_sweeps_equal_best_fit_one_by_one(capacity, seed):
    rng = random.Random(seed)
    lengths = [min(int(rng.expovariate(4 / capacity)) + 1, capacity) for _ in range(700)]
    places = packing.best_fit(Counter(lengths), capacity)
    fills, left = Counter(), Counter(lengths)
    by_length = places.sort_values("first").groupby("length")
    for length, rows in by_length:
        ends = [*rows["first"][1:], left[length]]
        for row, end in zip(rows.itertuples(), ends):
            for nth in range(end - row.first):
                fills[row.sequence + nth // row.each] += length
    assert Counter(fills.values()) == Counter(capacity - g for g in brute_best_fit(lengths, capacity))


def test_pieces_fill_sequences_without_gaps(spark, tokenizer, whole):
    docs, capacity = documents.table(spark), 256
    pieces = packing.tokenized_pieces(docs, tokenizer, capacity, 0)
    rows = packing.pack(pieces, capacity).collect()
    assert len(rows) == pieces.count()
    want = Counter()
    for doc in docs.collect():
        ids = whole.encode(doc.text or "", add_special_tokens=False).ids + [0]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            crc = crc32(np.array(ids[start:end], "<u4").tobytes())
            want[doc.doc_id, piece, start, end - start, crc] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == len(brute_best_fit([r.length for r in rows], capacity))


def test_no_documents(spark, tokenizer):
    docs = documents.table(spark).limit(0)
    assert packing.pack(packing.tokenized_pieces(docs, tokenizer, 64, 0), 64).count() == 0
