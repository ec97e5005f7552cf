"""Avro object container files as rows, without the connector package.

A file is a header with its schema, then blocks of records, each followed by
the file's sync marker.  Tasks decode block by block into Arrow batches, so a
task holds one file's bytes and one block's rows.  Files written under older
or newer schemas are read together: columns are matched by name, and a column
that a file lacks is NULL in its rows.

A file that was cut short gives the records of its whole blocks;
``avro_file_report`` names such files.  Blocks may be plain or deflated.
"""

from __future__ import annotations

import datetime as _dt
import json
import struct
import sys
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks carry this module's code, so executors need pyarrow only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"Obj\x01"
#: Avro's primitive and logical types as Spark types.
SPARK_TYPES = {"boolean": "boolean", "int": "int", "long": "bigint", "float": "float", "double": "double", "bytes": "binary",
               "string": "string", "enum": "string", "fixed": "binary", "null": "string", "date": "date",
               "timestamp-millis": "timestamp", "timestamp-micros": "timestamp",
               "local-timestamp-millis": "timestamp_ntz", "local-timestamp-micros": "timestamp_ntz"}
FLOATS = {"float": ("<f", 4), "double": ("<d", 8)}
EPOCH = _dt.datetime(1970, 1, 1)


class DamagedFile(ValueError):
    """Raised where a file can't be read on; what came before it is good."""


class Bytes:
    """A position in a file's bytes."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0

    def take(self, n: int) -> bytes:
        out = self.data[self.at:self.at + n]
        if n < 0 or len(out) < n:
            raise DamagedFile("cut short")
        self.at += n
        return out

    def number(self) -> int:
        """A zigzag variable-length integer."""
        data, at, shift, value = self.data, self.at, 0, 0
        try:
            while True:
                byte = data[at]
                at += 1
                value |= (byte & 0x7F) << shift
                if byte < 0x80:
                    break
                shift += 7
        except IndexError:
            raise DamagedFile("cut short") from None
        self.at = at
        return (value >> 1) ^ -(value & 1)


def _names(schema: dict | list | str) -> tuple[str | list, str | None]:
    """The Avro type of a schema node, and its logical type."""
    return (schema["type"], schema.get("logicalType")) if isinstance(schema, dict) else (schema, None)


def value_reader(schema: dict | list | str) -> Callable[[Bytes], object]:
    """A function that reads one value of an Avro schema."""
    kind, logical = _names(schema)
    if isinstance(kind, dict):
        return value_reader(kind)
    if isinstance(kind, list):
        branches = [value_reader(branch) for branch in kind]
        return lambda source: branches[source.number()](source)
    if kind == "null":
        return lambda source: None
    if kind == "boolean":
        return lambda source: source.take(1) == b"\x01"
    if kind in ("int", "long"):
        if logical in ("timestamp-millis", "local-timestamp-millis"):
            return lambda source: EPOCH + _dt.timedelta(milliseconds=source.number())
        if logical in ("timestamp-micros", "local-timestamp-micros"):
            return lambda source: EPOCH + _dt.timedelta(microseconds=source.number())
        if logical == "date":
            return lambda source: (EPOCH + _dt.timedelta(days=source.number())).date()
        return Bytes.number
    if kind in FLOATS:
        layout, width = FLOATS[kind]
        return lambda source: struct.unpack(layout, source.take(width))[0]
    if kind == "string":
        return lambda source: source.take(source.number()).decode()
    if kind == "bytes":
        return lambda source: source.take(source.number())
    if kind == "fixed":
        return lambda source: source.take(schema["size"])
    if kind == "enum":
        return lambda source: schema["symbols"][source.number()]
    raise DamagedFile(f"unsupported type {kind}")


def spark_type(schema: dict | list | str) -> str:
    """The Spark type of a column's Avro schema; a union with null is its other branch."""
    kind, logical = _names(schema)
    if isinstance(kind, dict):
        return spark_type(kind)
    if isinstance(kind, list):
        return spark_type(next((branch for branch in kind if branch != "null"), "null"))
    return SPARK_TYPES.get(logical) or SPARK_TYPES[kind]


def read_header(source: Bytes) -> tuple[list[dict], str, bytes]:
    """A file's columns, its codec and its sync marker."""
    if source.take(4) != MAGIC:
        raise DamagedFile("not an Avro file")
    meta: dict[bytes, bytes] = {}
    while count := source.number():
        if count < 0:  # then the entries' size in bytes comes first
            count = -count
            source.number()
        for _ in range(count):
            key = source.take(source.number())
            meta[key] = source.take(source.number())
    try:
        return json.loads(meta[b"avro.schema"])["fields"], meta.get(b"avro.codec", b"null").decode(), source.take(16)
    except (KeyError, TypeError, ValueError) as wrong:
        raise wrong if isinstance(wrong, DamagedFile) else DamagedFile("not a file of records") from wrong


def read_blocks(content: bytes) -> Iterator[dict[str, list]]:
    """The columns of each whole block; raises DamagedFile where the file breaks off."""
    source = Bytes(content)
    fields, codec, marker = read_header(source)
    if codec not in ("null", "deflate"):
        raise DamagedFile(f"unsupported codec {codec}")
    readers = [(field["name"], value_reader(field["type"])) for field in fields]
    while source.at < len(content):
        count = source.number()
        data = source.take(source.number())
        if source.take(16) != marker:
            raise DamagedFile("broken block")
        try:
            block = Bytes(zlib.decompress(data, -15) if codec == "deflate" else data)
            columns: dict[str, list] = {name: [] for name, _ in readers}
            for _ in range(count):
                for name, read in readers:
                    columns[name].append(read(block))
        except (DamagedFile, zlib.error, UnicodeDecodeError, IndexError, OverflowError) as wrong:
            raise DamagedFile("broken block") from wrong
        yield columns | {"": [None] * count}


def merged_schema(files: DataFrame) -> T.StructType:
    """All columns that any of the files has.  Files share few schemas, so only distinct ones are collected."""
    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for batch in batches:
            for content in batch.column(0).to_pylist():
                try:
                    fields = read_header(Bytes(content or b""))[0]
                    found.update((i, field["name"], spark_type(field["type"])) for i, field in enumerate(fields))
                except DamagedFile:
                    continue
        yield pa.RecordBatch.from_pylist([dict(zip(("place", "name", "type"), f)) for f in found],
                                         pa.schema([("place", pa.int32()), ("name", pa.string()), ("type", pa.string())]))

    rows = files.select("content").mapInArrow(columns, "place int, name string, type string").groupBy("name").agg(
        F.min("place").alias("place"), F.max_by("type", F.when(F.col("type").isin("bigint", "double"), 1).otherwise(0)).alias("type"))
    return T._parse_datatype_string(", ".join(f"`{r.name}` {r.type}" for r in rows.orderBy("place", "name").collect()) or "empty string")


def decode_avro(files: DataFrame, schema: T.StructType | str | None = None) -> DataFrame:
    """The records of files given as rows of ``path, content``.

    Returns ``path``, ``position`` (the record's place in its file, from 0) and
    the columns of ``schema``, by default all that any file has.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if schema is None:
        schema = merged_schema(files)
    elif isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    out = T.StructType([T.StructField("path", T.StringType()), T.StructField("position", T.LongType()), *schema.fields])
    arrow = to_arrow_schema(out)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*[column.to_pylist() for column in batch.columns]):
                position = 0
                try:
                    for block in read_blocks(content or b""):
                        n = len(block[""])
                        arrays = [pa.array([path] * n, pa.string()), pa.array(range(position, position + n), pa.int64())]
                        arrays += [pa.array(block.get(f.name, block[""]), f.type) for f in list(arrow)[2:]]
                        yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
                        position += n
                except DamagedFile:
                    continue  # avro_file_report tells which files these are

    return files.select("path", "content").mapInArrow(decode, out)


def avro_file_report(files: DataFrame) -> DataFrame:
    """Per file the number of records that can be read, and why no more: NULL for a sound file."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*[column.to_pylist() for column in batch.columns]):
                records, damage = 0, None
                try:
                    for block in read_blocks(content or b""):
                        records += len(block[""])
                except DamagedFile as wrong:
                    damage = str(wrong)
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [records], "damage": pa.array([damage], pa.string())})

    return files.select("path", "content").mapInArrow(report, "path string, records long, damage string")


def read_avro_files(spark: SparkSession, pattern: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The records of all Avro files under a path or glob."""
    return decode_avro(spark.read.format("binaryFile").load(pattern), schema)
