import collections

from costlens.llm.scratch import scratch_path
from costlens.llm.shuffling import shard_of, with_slots, write_shuffled
from tests.llm.rows import documents


def shuffled(spark, docs, **options):
    return with_slots(write_shuffled(docs, scratch_path(spark, "test-shards"), **options))


def test_every_row_is_written_once_at_a_gapless_slot(spark):
    docs = documents(spark)
    out = shuffled(spark, docs, n_shards=5, bucket_bytes=4000)
    assert sorted(map(str, out.select("doc.*").collect())) == sorted(map(str, docs.collect()))
    slots = collections.defaultdict(list)
    for r in out.select("shard", "slot").collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_files_are_in_slot_order_and_reruns_agree(spark):
    docs = documents(spark)
    orders = []
    for _ in range(2):
        path = scratch_path(spark, "test-shards")
        write_shuffled(docs, path, n_shards=2)
        places = spark.read.parquet(f"{path}/shard=1").select("doc.doc_id", "place").collect()
        assert [r.place for r in places] == list(range(len(places)))
        orders.append([r.doc_id for r in places])
    assert orders[0] == orders[1] != sorted(orders[0], key=lambda x: (x is None, x))


def test_a_key_of_a_third_of_the_rows_spreads_over_buckets_of_its_shard(spark):
    rows = [(7 if i % 3 == 0 else i, "same text " * 10, "en", "a", 0) for i in range(3000)]
    path = scratch_path(spark, "test-shards")
    write_shuffled(documents(spark, rows), path, n_shards=4, bucket_bytes=10_000)
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("shard", "bucket").count().collect()]
    assert max(sizes) < 250 and len(sizes) > 20


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5000)
    rows = keys.select(shard_of(keys["id"], 24, 3).alias("old"), shard_of(keys["id"], 25, 3).alias("new")).collect()
    moved = [r for r in rows if r.old != r.new]
    assert 100 < len(moved) < 320 and {r.new for r in moved} == {24}
    assert min(collections.Counter(r.old for r in rows).values()) > 150


def test_no_documents(spark):
    assert shuffled(spark, documents(spark, [])).count() == 0
