"""The operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm import decontamination, html_text, mixing, packing, phrases, quality, repeats
from bramble.llm import sharding, simhash, toxicity, url_reputation, vector_search, whitening
from bramble.sources.tables import read_table

SHINGLE_WORDS = 4
DIFFERING_BITS = 4
SHARDS = 16
#: Bytes from which a passage that occurs again is removed.
REPEATED_BYTES = 400
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_PASSES = 2
#: Labels that the toxicity model may learn from, and the score from which it rejects a document.
TOXICITY_LEARNED = "crc32(cast(cast(doc_id as string) as binary)) % 4 <> 2"
REJECTED_FROM = 0.3
#: The same for the quality model, which accepts documents from its score on.
QUALITY_LEARNED = "crc32(cast(cast(doc_id as string) as binary)) % 5 <> 0"
GOOD_FROM = 0.3
ADDRESS_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
                 ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: A host is blocked if more than this share of its pages is surely bad.
MOST_BAD_PAGES = 0.3
TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and its fingerprint in hexadecimal digits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"),
                                           SHINGLE_WORDS, DIFFERING_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in which items."""
    docs = read_table(spark, tables_dir, "documents")
    hits = decontamination.find_benchmark_words(docs, read_table(spark, tables_dir, "benchmark"))
    counted = hits.select(
        "doc_id", "text_hash", decontamination.covered_words("spans").alias("n_hit"),
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       decontamination.word_count("text").alias("n_words"))
    return rows.alias("doc").join(
        counted.alias("hit"), F.col("doc.doc_id").eqNullSafe(F.col("hit.doc_id"))
        & (F.col("doc.text_hash") == F.col("hit.text_hash")), "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there, by equal shares of the bytes. A NULL text
    counts as empty."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", sharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_slots(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(rows, SOURCE_WEIGHTS, MIX_SHARE, MOST_PASSES, F.col("size")).select(
        "doc.doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        "taken")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(TOXICITY_LEARNED))
    return docs.select("doc_id", (~F.expr(TOXICITY_LEARNED)).alias("held_out"),
                       toxicity.score_column(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECTED_FROM).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit(docs, read_table(spark, tables_dir, "labels").where(QUALITY_LEARNED))
    return docs.select("doc_id", (~F.expr(QUALITY_LEARNED)).alias("held_out"),
                       quality.score_column(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every twentieth vector."""
    vectors = vector_search.whole_components(read_table(spark, tables_dir, "embeddings"), 64)
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow or block. A page counts as judged if the document that its address ends
    in has a quality label."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    document = F.expr(r"try_cast(regexp_extract(url, '/(\\d+)(?:\\.html)?/?(?:[?#]|$)', 1) as bigint)")
    outcomes = (pages.select(url_reputation.host("url").alias("host"), document.alias("doc_id"))
                .join(read_table(spark, tables_dir, "labels"), "doc_id")
                .select("host", (1 - F.col("quality")).alias("bad")))
    return url_reputation.judge_urls(pages, outcomes, ADDRESS_RULES, MOST_BAD_PAGES).select(
        "page.page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.mark_repeats(docs, REPEATED_BYTES).select(
        "doc.doc_id", repeats.removal_report("doc.text", "spans").alias("report")).select(
        "doc_id", "report.*")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that hold together best."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.tokenized_pieces(read_table(spark, tables_dir, "documents"), tokenizer,
                                      SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four directions in which the vectors vary most, whitened."""
    vectors = vector_search.whole_components(read_table(spark, tables_dir, "embeddings"), 256)
    return whitening.whiten(vectors, 4)
