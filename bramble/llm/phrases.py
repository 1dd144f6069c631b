"""Phrases whose words occur together more often than by chance.

Words get ids by frequency. Each task counts the phrases of a chunk of text as pairs (phrase of
k - 1 words, next word): the plane of both ids is cut into tiles, full tiles are counted by direct
address and the thin rest as sorted coordinates. Spark adds up the counts of all chunks, and the
frequent pairs are the phrases that the next length extends in the same way.

What the tasks are sent has a fixed size: ids for the most frequent words, and bit maps that tell
words and phrases which are surely too rare. Other words go by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.tables import stored

#: Bytes of text that are counted at a time.
CHUNK = 1 << 23
#: Words that have an id of their own in the tasks, over all languages.
NUMBERED = 1 << 20
#: Bits of each map of frequent words or phrases, as a power of two.
MAP_BITS = 27
#: Side of a tile, and the share of its cells from which pairs are counted by direct address.
TILE, FULL = 1024, 0.25
NO_LANGUAGE = "und"

STOP = b"."
#: Lower-cases A-Z and turns every mark that ends a piece of text into a stop.
FOLDED = bytes(ord(STOP) if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b
               for b in range(256))


@dataclass
class Known:
    """What tasks know about frequent words and phrases; of bounded size."""
    salt: str
    words: dict[str, pa.Array] = field(default_factory=dict)
    maps: list[np.ndarray] = field(default_factory=list)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """Words and stops of the texts in the order of the text, per language, a chunk at a time."""
    def parts():
        for lang, texts in waiting.items():
            words = b" . ".join(texts).split()
            yield lang, pa.array(words, pa.binary()).dictionary_encode()
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            folded = text.as_buffer().to_pybytes().translate(FOLDED) if text.is_valid else b""
            waiting.setdefault(lang, []).append(folded.replace(STOP, b" . "))
            size += len(folded)
            if size >= CHUNK:
                yield from parts()
                waiting, size = {}, 0
    yield from parts()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in chunks(batches):
        n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        keep = pc.not_equal(words.dictionary, STOP)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(n), pa.string()), words.dictionary.cast(pa.string()), pa.array(n)],
            ["lang", "word", "n"]).filter(keep)


def map_places(ids: np.ndarray) -> np.ndarray:
    """The bit of each phrase (a row of word ids) in the map of its length."""
    h = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        h = (h ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return (h >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def in_map(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = map_places(ids)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and their counts. Ids run by frequency, so the tiles near the origin
    are full and are counted by direct address; all others are sorted."""
    width = int(second.max(initial=0)) // TILE + 1
    tile = first // TILE * width + second // TILE
    numbers, sizes = np.unique(tile, return_counts=True)
    found = []
    for number in numbers[sizes >= FULL * TILE * TILE]:
        inside = tile == number
        cell = first[inside] % TILE * TILE + second[inside] % TILE
        counts = np.bincount(cell, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((number // width * TILE + cells // TILE, number % width * TILE + cells % TILE,
                      counts[cells]))
        first, second, tile = first[~inside], second[~inside], tile[~inside]
    codes, counts = np.unique(first * (width * TILE) + second, return_counts=True)
    found.append((codes // (width * TILE), codes % (width * TILE), counts))
    return tuple(np.concatenate(column) for column in zip(*found))


def by_frequency(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes below ``n``, numbered anew from the most frequent one."""
    rank = np.empty(n, np.int64)
    rank[np.argsort(-np.bincount(codes, minlength=n), kind="stable")] = np.arange(n)
    return rank


def count_phrases(batches: Iterator[pa.RecordBatch], length: int,
                  known: Known) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of ``length`` words all of whose parts may be frequent."""
    for lang, words in chunks(batches):
        texts = words.dictionary
        numbers = pc.index_in(texts, known.words.get(lang, pa.array([], pa.binary())))
        ids = numbers.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        other = np.flatnonzero(ids < 0)
        ids[other] = [word_hash(known.salt, word) for word in texts.take(pa.array(other)).to_pylist()]
        frequent = in_map(known.maps[0], ids[:, None]) & (
            pc.not_equal(texts, STOP).to_numpy(zero_copy_only=False))
        codes = words.indices.to_numpy().astype(np.int64)
        start = np.flatnonzero(frequent[codes])
        unit = last = by_frequency(codes, len(texts))[codes]
        for n in range(2, length + 1):
            # a phrase of n words starts where two phrases of n - 1 words follow each other
            follows = np.flatnonzero(np.diff(start) == 1)
            begin = start[follows]
            if n == length:
                break
            phrases = ids[codes[begin[:, None] + np.arange(n)]]
            start = begin[in_map(known.maps[n - 1], phrases)]
            _, pair = np.unique(unit[start] * len(texts) + last[start + n - 1], return_inverse=True)
            unit = np.zeros(len(codes), np.int64)
            unit[start] = by_frequency(pair, int(pair.max(initial=0)) + 1)[pair]
        at, number = unit[begin], last[begin + length - 1]
        left, right, n = count_pairs(at, number)
        # any place where a pair occurs tells its words
        prefix, word = np.zeros(int(at.max(initial=0)) + 1, np.int64), np.zeros(len(texts), np.int64)
        prefix[at], word[number] = begin, begin + length - 1
        places = [prefix[left] + i for i in range(length - 1)] + [word[right]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(n), pa.string()), *(pa.array(ids[codes[p]]) for p in places),
             pa.array(n)], ["lang", *word_columns(length), "n"])


def word_hash(salt: str, word: bytes) -> int:
    """A negative id for a word without a number, the same as ``hashed`` gives."""
    return (xxhash.xxh64_intdigest(salt.encode() + word, 42) | 1 << 63) - (1 << 64)


def hashed(salt: str) -> F.Column:
    return F.xxhash64(F.concat(F.lit(salt), F.col("word"))).bitwiseOR(F.lit(-2 ** 63))


def word_columns(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def frequent_map(phrases: DataFrame, length: int) -> np.ndarray:
    """The bit map of a table of phrases, put together by Spark."""
    def places(batches):
        for batch in batches:
            ids = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            # Spark counts the places of a bit map from 1
            yield pa.RecordBatch.from_arrays([pa.array(map_places(ids) + 1)], ["place"])
    parts = (phrases.select(*word_columns(length)).mapInArrow(places, "place long")
             .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for part in parts:
        end = part["bucket"] * len(part["bits"])
        bits[end - len(part["bits"]):end] = np.frombuffer(part["bits"], np.uint8)
    return bits


def number_words(vocabulary: DataFrame, least: int) -> tuple[DataFrame, Known]:
    """Frequent words with their ids (w0), and what the tasks are told about them."""
    for attempt in count():
        known = Known(str(attempt))
        if vocabulary.groupBy("lang", hashed(known.salt)).count().where("count > 1").isEmpty():
            break
    frequent = vocabulary.where(F.col("n") >= least).withColumn(
        "level", F.floor(F.log2("n") * 8).cast("int"))
    levels = sorted(frequent.groupBy("level").count().collect(), reverse=True)
    sizes = np.cumsum([level["count"] for level in levels])
    lowest = min((level["level"] for level, size in zip(levels, sizes) if size <= NUMBERED),
                 default=1 << 30)
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    numbered = frequent.where(F.col("level") >= lowest).withColumn(
        "w0", (F.row_number().over(by_count) - 1).cast("long"))
    others = frequent.where(F.col("level") < lowest).withColumn("w0", hashed(known.salt))
    words = stored(numbered.unionByName(others).select(
        "lang", "w0", F.col("word").alias("phrase"), "n"), "frequent-words")
    table = words.where("w0 >= 0").select("lang", "w0", "phrase").toPandas().sort_values("w0")
    known.words = {lang: pa.array(rows["phrase"]).cast(pa.binary())
                   for lang, rows in table.groupby("lang")}
    known.maps.append(frequent_map(words, 1))
    return words, known


def with_scores(counts: list[DataFrame], length: int) -> DataFrame:
    """The phrases of one length with their text, and their lowest-scoring cut as l, r and score."""
    table = counts[length - 1].withColumnRenamed("n", "a")
    columns, cuts = word_columns(length), []
    for cut in range(1, length):
        for side, taken in (("l", columns[:cut]), ("r", columns[cut:])):
            part = counts[len(taken) - 1].select(
                "lang", *(F.col(own).alias(c) for own, c in zip(word_columns(len(taken)), taken)),
                F.col("n").alias(f"{side}{cut}"), F.col("phrase").alias(f"{side}_text{cut}"))
            table = table.join(part, ["lang", *taken])
        score = F.expr(f"cast(1000000 as decimal(7, 0)) * a * a "
                       f"div (cast(l{cut} as decimal(20, 0)) * r{cut})")
        cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"),
                             F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    return table.select("lang", *columns, F.concat_ws(" ", "l_text1", "r_text1").alias("phrase"),
                        "a", F.array_min(F.array(*cuts)).alias("best")).select(
        "lang", *columns, "phrase", "a", "best.l", "best.r", "best.score")


def not_within_longer(phrases: DataFrame, longer: DataFrame, length: int,
                      share: int) -> DataFrame:
    """Leave out phrases of which ``share`` percent or more lie inside one phrase with a word more.
    Phrases that are longer still need no look: their own parts are at least as frequent."""
    columns, all_columns = word_columns(length), word_columns(length + 1)
    parts = [longer.select("lang", *(F.col(c).alias(own) for c, own in zip(taken, columns)), "n")
             for taken in (all_columns[:-1], all_columns[1:])]
    most = parts[0].unionByName(parts[1]).groupBy("lang", *columns).agg(F.max("n").alias("longer"))
    return phrases.join(most, ["lang", *columns], "left").where(
        F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50,
                 best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of every language.

    A-Z are lower-cased, phrases do not cross punctuation or line ends, and a phrase counts from
    ``least`` occurrences on. Cutting it in two parts that occur l and r times gives the score
    floor(1000000 * a * a / (l * r)); the lowest-scoring cut counts. A phrase is left out if
    ``share`` percent of its occurrences lie inside one longer phrase. Columns: lang, rank (from
    1), phrase, a (occurrences), l, r, n (words of the language) and score.

    NULL texts are empty, a NULL language is ``und``; repeated rows count each time. Without
    frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text).cast("binary").alias("text"))
    # the chunks have counted already, so their few repeats are added up after the shuffle alone
    vocabulary = stored(texts.mapInArrow(count_words, "lang string, word string, n long")
                        .repartition("lang", "word").groupBy("lang", "word").agg(F.sum("n").alias("n")), "vocabulary")
    words, known = number_words(vocabulary, least)
    counts, scored = [words], []
    for length in range(2, longest + 1):
        columns = word_columns(length)
        schema = f"lang string, {', '.join(f'{c} long' for c in columns)}, n long"
        frequent = stored(
            texts.mapInArrow(partial(count_phrases, length=length, known=known), schema)
            .repartition("lang", *columns).groupBy("lang", *columns).agg(F.sum("n").alias("n")).where(F.col("n") >= least),
            f"phrases-of-{length}")
        scored.append(stored(with_scores([*counts, frequent.withColumn("phrase", F.lit(None))],
                                         length), f"scores-of-{length}"))
        counts.append(scored[-1].select("lang", *columns, "phrase", F.col("a").alias("n")))
        if length < longest:
            known.maps.append(frequent_map(frequent, length))
    kept = [not_within_longer(rows, counts[length], length, share) if length < longest else rows
            for length, rows in enumerate(scored, start=2)]
    candidates = reduce(DataFrame.unionByName, (
        rows.select("lang", "phrase", "a", "l", "r", "score") for rows in kept))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(
        F.desc("score"), F.desc("a"), "phrase"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return (candidates.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
