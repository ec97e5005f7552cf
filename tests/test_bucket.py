import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidelake.functions.bucket import bucket_of, bucket_of_value, murmur3_32, murmur3_32_array


def test_known_vector():
    assert murmur3_32(b"trade") == -340530258
    assert bucket_of_value("trade", 16) == 14
    assert murmur3_32(b"") == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=60))
def test_vectorised_hash_equals_scalar(values):
    hashed = murmur3_32_array(pa.array(values, type=pa.string()))
    assert [int(h) for h in hashed] == [murmur3_32(v.encode("utf-8")) for v in values]


def test_bucket_column(spark):
    df = spark.createDataFrame([("trade",), ("",), (None,), ("ünïcødé",)], "k string")
    got = {r.k: r.b for r in df.select("k", bucket_of("k", 16).alias("b")).collect()}
    assert got["trade"] == 14
    assert got[None] is None
    assert all(0 <= got[k] < 16 for k in ("", "ünïcødé"))
    assert got["ünïcødé"] == bucket_of_value("ünïcødé", 16)
