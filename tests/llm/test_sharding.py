import zlib

from pyspark.sql import functions as F

from bramble.llm import jobs, sharding
from tests.llm import documents


def test_shards_are_contiguous_balanced_and_numbered(spark):
    docs = documents.table(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", sharding.text_size("text").alias("size"), "shard")
    got = sorted(sharding.shard_slots(rows, 4).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in docs.collect())
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total = sum(r["size"] for r in got)
    end = 0
    for r in got:
        end += r["size"]
        middle = end - r["size"] // 2 - 1
        assert r.shard == min(int(middle / (total / 4)), 3)
    for shard in {r.shard for r in got}:
        assert [r.slot for r in got if r.shard == shard] == list(
            range(sum(r.shard == shard for r in got)))


def test_whole_documents_go_where_their_ids_go(spark):
    docs = documents.table(spark)
    out = sharding.shard_documents(docs, 4)
    assert out.columns == docs.columns and out.count() == docs.count()
    slots = sharding.shard_slots(docs.select("doc_id", sharding.text_size("text").alias("size")), 4)
    expected = {r.doc_id: r.s for r in slots.groupBy("doc_id").agg(F.min("shard").alias("s")).collect()}
    assert all(r.shard == expected[r.doc_id] for r in out.collect() if r.doc_id not in (None, 6))


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1, 10), (None, 3)], "doc_id long, size long")
    assert sorted(r.slot for r in sharding.shard_slots(rows, 16).collect()) == [0, 0]
    assert sharding.shard_slots(rows.limit(0), 16).count() == 0
    assert sharding.shard_documents(documents.table(spark).limit(0), 16).count() == 0


def test_job_over_odd_documents(spark, tmp_path):
    rows = [(1, "abc"), (2, None), (3, ""), (3, ""), (None, "é")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.document_shards(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert 0 <= shard < 16 and slots == list(range(len(slots)))
