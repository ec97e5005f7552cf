"""Reading raw files: a table's Parquet data files and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.operators.table import Table, stored_partition_text


def read_table_files(table: Table, column: str, value) -> DataFrame:
    """Every data file under a table's folders for one partition value, commit record bypassed.

    Files of uncommitted or rolled-back writes are included: this reads
    what storage holds, as a raw file reader would.  Column names come from
    the table's layout, the partition value from the folder names.
    """
    spark = table.spark
    layout = table.layout()
    src = layout.field_by_name(column)
    frames = []
    for spec_id in dict.fromkeys(lay.spec_id for lay in table.layouts()):
        spec = table.spec(spec_id)
        part = next((p for p in spec if p.source_id == src["id"] and p.transform == "identity"), None)
        if part is None:
            continue
        base = table.spec_dir(spec_id)
        identity_sources = {p.source_id for p in spec if p.transform == "identity"}
        fields = [T.StructField(f"f{f['id']}", T._parse_datatype_string(f["type"]))
                  for f in layout.fields if f["id"] not in identity_sources]
        fields += [T.StructField("write", T.StringType())]
        types = {f["id"]: f["type"] for x in table.layouts() for f in x.fields}
        fields += [T.StructField(p.name, T.IntegerType() if p.buckets is not None else
                                 T._parse_datatype_string(types.get(p.source_id, "string")))
                   for p in spec]
        fields += [T.StructField(f"_long_{p.name}", T.StringType()) for p in spec if p.transform == "identity"]
        glob = "/".join([base, "write=*"] + [f"{p.name}=*" for p in spec])
        try:
            df = spark.read.schema(T.StructType(fields)).option("basePath", base).parquet(glob)
        except Exception as exc:  # a layout with no files on storage
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                continue
            raise
        cols = []
        for f in layout.fields:
            p = next((q for q in spec if q.source_id == f["id"] and q.transform == "identity"), None)
            if p is None:
                cols.append(F.col(f"f{f['id']}").alias(f["name"]))
            else:
                cols.append(stored_partition_text(p.name).alias(f["name"]))
        frames.append(df.select(*cols).where(F.col(column) == F.lit(value)))
    if not frames:
        return spark.createDataFrame([], layout.struct())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_json_files(spark: SparkSession, pattern: str, multi_line: bool = False) -> DataFrame:
    """JSON documents under a path or glob as rows, with the schema inferred from them."""
    return spark.read.option("multiLine", multi_line).json(pattern)
