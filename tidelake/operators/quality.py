"""Checks of what producers send: fields with their JSON types, and prices far from the usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.decode import value_text, with_decode_state


def field_types(records: DataFrame) -> DataFrame:
    """Every top-level field of the log's JSON objects and each type of its values: records, first and last seen.

    A name that an object repeats counts once per type.
    """
    objects = with_decode_state(records.select("timestamp", "value")).where(F.col("_obj").isNotNull())
    # A map keeps repeated names, unlike the decoded object.
    fields = F.map_entries(F.from_json(value_text(F.col("value")), "map<string,variant>"))
    typed = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), _json_type(f["value"]).alias("json_type")))
    return (objects.select("timestamp", F.inline(F.array_distinct(typed))).groupBy("field", "json_type")
            .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def _json_type(value: Column) -> Column:
    name = F.coalesce(F.call_function("schema_of_variant", value), F.lit("VOID"))
    return (F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").otherwise("number"))


def price_outliers(trades: DataFrame, factor: float) -> DataFrame:
    """Trades priced at 0 or less, or beyond ``factor`` times their symbol's median of the day, up or down.

    The median is exact, the lower of two middle prices.  Equal prices are
    counted before they are sorted, so a task holds a group's distinct prices.
    """
    group = ["symbol", "day"]
    rows = (trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("trade_time").isNotNull())
            .select("trade_id", "symbol", F.to_date("trade_time").alias("day"), "price"))
    counts = rows.where("price > 0").groupBy(*group, "price").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("price"))
    median = (counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(Window.partitionBy(*group)))
              .where("2 * upto >= all AND 2 * (upto - n) < all").select(*group, F.col("price").alias("median_price")))
    far = (F.col("price") <= 0) | (F.col("price") > factor * F.col("median_price")) | (F.col("price") < F.col("median_price") / factor)
    return rows.join(median, group, "left").where(far).select("trade_id", "symbol", "day", "price", "median_price")
