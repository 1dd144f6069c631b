import re

from pyspark.sql import functions as F

from bramble.llm import decontamination as dec
from tests.llm import documents


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items, n=10):
    words, hit, found = tokens(text), set(), set()
    for item, item_text in items:
        w = tokens(item_text)
        size = min(len(w), n)
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(hit), found


def items_table(spark):
    texts = documents.texts()
    base = texts[6]
    rows = [(1, base[200:420]), (2, base[230:500].upper()), (3, "two, WORDS!"), (4, None), (5, "..."),
            (6, "straße äÖ"), (7, texts[-1][:200]), (7, "One"), (None, "one")]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


def test_hits_match_a_plain_search(spark, monkeypatch):
    docs = documents.table(spark)
    rows, items = items_table(spark)
    rows = [r for r in rows if r[0] is not None]
    for bound in (200_000, 0):  # sent to all executors, or shuffled
        monkeypatch.setattr(dec, "BROADCAST_WINDOWS", bound)
        found = dec.find_benchmark_words(docs, items).select(
            "doc_id", dec.covered_words("spans").alias("n"), "items")
        got = {r.doc_id: (r.n, set(r["items"])) for r in found.collect()}
        want = {r.doc_id: brute(r.text, rows) for r in docs.distinct().collect()}
        assert got == {k: v for k, v in want.items() if v[0]}


def test_words_are_letters_and_digits(spark):
    # Made up for the test.
    text = "".join(map(chr, range(128))) + " É9é-ß\u2028x \U0001F600 _a_B"
    row = spark.createDataFrame([(text,), (None,), ("",), ("--",)], "text string").select(
        dec.words("text").alias("words"), dec.word_count("text").alias("n")).collect()
    assert [r["words"] for r in row] == [tokens(text), [], [], []]
    assert [r["n"] for r in row] == [len(tokens(text)), 0, 0, 0]


def test_only_passages_with_benchmark_words_are_compared(spark):
    """Every window lies in one passage, and no row carries all words of its document."""
    for n, size in ((1, 1), (2, 5), (3, 7), (9, 9), (10, 10), (10, 14), (10, 61)):
        doc = spark.createDataFrame([([str(i) for i in range(1, size + 1)],)], "words array<string>")
        found = doc.select(F.inline(dec.passages("words", n))).collect()
        starts = [r["first"] + i for r in found
                  for i in range(len([w for w in r["passage"] if w]) - n + 1)]
        assert sorted(starts) == [*range(1, size - n + 2)]
        assert max(len(r["passage"]) for r in found) < 2 * n
    docs, (_, items) = documents.table(spark), items_table(spark)
    plan = dec.find_benchmark_words(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_documents_and_spans_are_removed(spark):
    docs = documents.table(spark)
    rows, items = items_table(spark)
    clean = dec.drop_contaminated(docs, items)
    want = docs.where(~F.coalesce(F.col("doc_id").isin(
        [r.doc_id for r in dec.find_benchmark_words(docs, items).collect()]), F.lit(False)))
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, want.collect()))
    cut = {r.doc_id: r.text for r in dec.remove_benchmark_spans(docs, items).collect()}
    assert cut[5] == "" and cut[1] == "" and cut[0] is None and cut[10] != docs.collect()[10].text
    assert len(tokens(cut[6])) == len(tokens(documents.texts()[6])) - brute(
        documents.texts()[6], rows[:3])[0]


def test_empty_tables(spark):
    docs, (_, items) = documents.table(spark), items_table(spark)
    assert dec.find_benchmark_words(docs, items.limit(0)).count() == 0
    assert dec.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert dec.drop_contaminated(docs.limit(0), items).count() == 0
