"""Matching log records to the batches that read them."""

from tidelake.operators.offsets import assign_batches, mean_span

# Offsets and batches in these tests are made up for the test.


def test_each_record_meets_few_ranges_whatever_their_sizes(spark):
    spans = [(0, 0, 3000), *[(b, 3000 + 3 * b, 3003 + 3 * b) for b in range(1, 1000)], (1000, 10, 20), (1001, 7, 7)]
    ranges = spark.createDataFrame([(b, "t", 0, s, e) for b, s, e in spans], "batch_id long, topic string, partition int, start_offset long, end_offset long")
    records = spark.createDataFrame([("t", 0, o) for o in range(7000)], "topic string, partition int, offset long")
    got = sorted((r.offset, r.batch_id) for r in assign_batches(records, ranges).collect())
    assert got == sorted((o, b) for b, s, e in spans for o in range(s, e) if o < 7000)
    assert mean_span(ranges) == 6
    assert mean_span(ranges.where("batch_id < 0")) == 1


def test_copies_of_a_record_count_once_without_a_shuffle_of_their_own(spark):
    records = spark.range(60).selectExpr("IF(id < 60, 'trades', '') AS topic", "CAST(id % 2 AS INT) AS partition", "id % 20 AS offset", "CAST(id % 20 AS STRING) AS text")
    ranges = spark.createDataFrame([(b, "trades", p, 5 * b, 5 * b + 5) for b in range(3) for p in range(2)],
                                   "batch_id long, topic string, partition int, start_offset long, end_offset long")
    tagged = assign_batches(records, ranges, copies=True)
    assert sorted((r.partition, r.offset, r.batch_id) for r in tagged.collect()) == \
        sorted((o % 2, o, o // 5) for o in range(15))
    plan = tagged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
