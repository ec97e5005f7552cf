"""Jobs without fixed results, checked by their laws on the smallest scale."""

from collections import Counter

from pyspark.sql import functions as F

from tidelake.functions.bucket import bucket_of_value
from tidelake.functions.decode import TRADE_FIELDS, decode_trades
from tidelake.plans import messages, tables


def test_json_encode_round_trips(spark, small_dir):
    decoded = messages.json_decode_tolerant(spark, small_dir)
    encoded = messages.json_encode(spark, small_dir).select(
        "partition", "offset", F.encode("json", "UTF-8").alias("value"))
    again = decode_trades(encoded, keep=["partition", "offset"])
    assert Counter(decoded.collect()) == Counter(again.collect())


def test_publish_round_trips_with_dense_offsets(spark, small_dir):
    published = messages.publish_trades(spark, small_dir)
    keyed = tables.scan_keyed_table(spark, small_dir)
    back = decode_trades(published, keep=[]).select(*TRADE_FIELDS)
    assert Counter(back.collect()) == Counter(keyed.collect())
    per_part = published.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("m"),
                                                  F.count_distinct("offset").alias("d")).collect()
    assert all(r.m == r.n - 1 and r.d == r.n and 0 <= r.partition < 6 for r in per_part)
    keys = published.select(F.col("key").cast("string").alias("k"), "partition").collect()
    assert all(bucket_of_value(r.k, 6) == r.partition for r in keys)


def test_micro_batches_cover_every_record_once(spark, small_dir):
    plan = messages.stream_micro_batch(spark, small_dir, max_records=100).collect()
    batches = sorted({r.batch_id for r in plan})
    assert batches == list(range(len(batches)))
    per_batch = Counter()
    for r in plan:
        per_batch[r.batch_id] += r.records
    assert all(1 <= n <= 100 for n in per_batch.values())
    offsets = messages.log_offsets(spark, small_dir).collect()
    assert sum(per_batch.values()) == sum(r.records for r in offsets)
    for o in offsets:
        ranges = sorted((r.start_offset, r.end_offset) for r in plan if r.partition == o.partition)
        assert ranges[0][0] == o.earliest_offset and ranges[-1][1] == o.next_offset
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))


def test_preview_is_a_sub_multiset(spark, small_dir):
    rows = Counter(tables.preview_limit(spark, small_dir).collect())
    table = Counter(tables.scan_append_table(spark, small_dir).collect())
    assert sum(rows.values()) == min(5, sum(table.values()))
    assert all(table[r] >= n for r, n in rows.items())
