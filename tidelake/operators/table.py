"""Versioned tables on plain Parquet.

A table is a root folder::

    <root>/data/spec=<s>/write=<w>/<partition folders>/part-*.parquet   immutable writes
    <root>/_commits/   one row per commit (small Parquet appends)
    <root>/_layouts/   one row per schema or partition-layout change

Every Spark write lands in its own ``write=<id>`` folder and becomes visible
only when a commit row naming it is appended, so readers never see files of
an unfinished or failed write.  A version is the set of writes live at a
commit; time travel, rollback and expiry only touch commit rows.

Data files name columns by field id (``f1``, ``f2``...), and reads alias them
to the current names.  A rename is therefore metadata only, and a column
dropped and added again gets a new id, so old files read NULL in it.

Identity partition values live only in folder names and are read back from
them, so a filter on such a column prunes folders.  String values are stored
through a reversible encoding so that the empty string (which Spark would
write as the NULL partition) and control characters keep their identity.
Values too long for a folder name stand in the files, under a folder named by
their hash; only writes that hold such values read them from there.  A text
level with more values than FOLDERS_PER_WRITE, such as one by a unique id, has a
single folder per parent: its values stand in the files, which are sorted by
them, so a filter on such a level skips files and row groups by their bounds.

A backfill of many commits is one Spark job: its rows carry a hidden
``_tag`` (the commit that added them) and each commit refers to the write
"up to" its tag, so version n reads that write's rows with ``_tag <= n``.

Keyed tables carry hidden ordering columns; a read collapses the versions of
each key to the greatest ordering (merge on read) unless there is one row per
key: after a compaction, and while only new keys are added.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.bucket import bucket_of

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType(), False),
    T.StructField("parent_id", T.LongType(), True),
    T.StructField("operation", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("source", T.StringType(), True),
    T.StructField("source_batch", T.LongType(), True),
    T.StructField("schema_id", T.IntegerType(), False),
    T.StructField("base_id", T.LongType(), True),
    T.StructField("added", T.ArrayType(T.StructType([
        T.StructField("spec_id", T.IntegerType()), T.StructField("write_id", T.StringType()),
        T.StructField("upto", T.LongType()), T.StructField("location", T.StringType()),
        T.StructField("naming", T.StringType())])), True),
    T.StructField("removed", T.ArrayType(T.StructType([
        T.StructField("spec_id", T.IntegerType()), T.StructField("write_id", T.StringType())])), True),
    T.StructField("expired", T.ArrayType(T.LongType()), True),
    T.StructField("summary", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("erased", T.ArrayType(T.StringType()), True),  # data files no version reads any more
])

LAYOUT_SCHEMA = T.StructType([
    T.StructField("layout_id", T.IntegerType(), False),
    T.StructField("doc", T.StringType(), False),
])

#: Bulk writes get a task for about this many rows.
ROWS_PER_TASK = 2_000_000
#: Partition values that a write gives folders of their own; storage creates and lists each one by itself.
FOLDERS_PER_WRITE = 2_000
#: Summary of a keyed table's commit whose rows have one key each, none of which the version before it had.
NEW_KEYS = {"keys": "new"}
_ESC = "\u0001"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Marks folders named by a hash; no encoded value starts like this.
_HASHED = _ESC + _ESC + "\u0004"
#: Names of folders have at most 255 bytes, and a byte of a value takes up to three of them.
_FOLDER_BYTES = 72


def encode_partition_text(c: Column) -> Column:
    """Folder value for a string, reversible unless it is too long.

    Spark writes '' as the NULL partition, reads its name for that partition
    as NULL and cannot put U+0000 in a folder name, so such values (and any
    containing the escape mark U+0001) are stored as U+0001 followed by the
    value with U+0001 written as U+0001 U+0002 and U+0000 as U+0001 U+0003.
    Long values give a mark and their SHA-256.  Other values are unchanged.
    """
    body = F.replace(F.replace(c, F.lit(_ESC), F.lit(_ESC + "\u0002")), F.lit("\u0000"), F.lit(_ESC + "\u0003"))
    special = c.isin("", _NULL_FOLDER) | c.contains(_ESC) | c.contains("\u0000")
    text = F.when(special, F.concat(F.lit(_ESC), body)).otherwise(c)
    return F.when(F.octet_length(text) > _FOLDER_BYTES, F.concat(F.lit(_HASHED), F.sha2(c, 256))).otherwise(text)


def decode_partition_text(c: Column) -> Column:
    body = F.substring(c, 2, 1 << 30)
    plain = F.replace(F.replace(body, F.lit(_ESC + "\u0003"), F.lit("\u0000")), F.lit(_ESC + "\u0002"), F.lit(_ESC))
    return F.when(c.startswith(_ESC), plain).otherwise(c)


def stored_partition_text(name: str) -> Column:
    """The value of the text level ``name``, from its folder or from the files."""
    return F.when(F.col(name).startswith(_HASHED), F.col(f"_long_{name}")).otherwise(decode_partition_text(F.col(name)))


@dataclass
class PartitionField:
    """One level of a partition layout: identity or bucket[n] of a source field."""
    name: str
    source_id: int
    transform: str = "identity"

    @property
    def buckets(self) -> int | None:
        if self.transform.startswith("bucket["):
            return int(self.transform[7:-1])
        return None


@dataclass
class Layout:
    """A table definition: columns with ids, partition layout, key and ordering."""
    schema_id: int
    spec_id: int
    fields: list[dict]
    spec: list[PartitionField]
    last_field_id: int
    key: list[str] | None = None
    order: list[dict] = field(default_factory=list)
    adopted_names: dict | None = None

    def to_json(self) -> str:
        d = dict(self.__dict__)
        d["spec"] = [p.__dict__ for p in self.spec]
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> "Layout":
        d = json.loads(text)
        d["spec"] = [PartitionField(**p) for p in d["spec"]]
        return Layout(**d)

    def field_by_name(self, name: str) -> dict:
        for f in self.fields:
            if f["name"] == name:
                return f
        raise KeyError(f"no column {name!r}")

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f["name"], T._parse_datatype_string(f["type"]))
                             for f in self.fields])


class VersionNotFound(LookupError):
    """Raised for a version that never existed or has expired."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """Rows that the program holds, in one partition; Spark would start a Python task for every core to read them."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class Table:
    """A versioned table at a root path.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[dict] | None = None
        self._commit_files = 0  # files that held the commits when they were read
        self._just_committed = False
        self._layouts: list[Layout] | None = None
        self._scans: dict[tuple, DataFrame] = {}
        self._staged: set[tuple[int, str]] = set()
        self._with_long_texts: set[tuple[int, str]] = set()
        self.made: set[tuple[int, str]] = set()  # committed writes of this object, which it may delete again

    # ------------------------------------------------------------------ paths
    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    def spec_dir(self, spec_id: int) -> str:
        return f"{self.data_dir}/spec={spec_id}"

    def write_dir(self, spec_id: int, write_id: str) -> str:
        return f"{self.spec_dir(spec_id)}/write={write_id}"

    # --------------------------------------------------------------- creation
    @classmethod
    def exists(cls, spark: SparkSession, root: str) -> bool:
        return path_exists(spark, f"{root.rstrip('/')}/_layouts")

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: T.StructType | str,
               partition_by: list[str | tuple[str, int]] | None = None,
               key: list[str] | None = None, order: list[tuple[str, str]] | None = None,
               exist_ok: bool = True) -> "Table":
        """Create a table if absent (an existing one is opened unchanged).

        ``partition_by`` lists column names (identity) or ``(column, n)``
        pairs (bucket of n).  ``key`` makes a keyed table whose rows carry
        the hidden ``order`` columns (name, SQL type); the greatest ordering
        per key is the current row.  Without a key they are stored only.
        """
        if cls.exists(spark, root):
            if not exist_ok:
                raise FileExistsError(root)
            return cls(spark, root)
        if isinstance(schema, str):
            schema = T._parse_datatype_string(schema)
        fields = [{"id": i + 1, "name": f.name, "type": f.dataType.simpleString()}
                  for i, f in enumerate(schema.fields)]
        layout = Layout(schema_id=0, spec_id=0, fields=fields, spec=[],
                        last_field_id=len(fields), key=key,
                        order=[{"name": n, "type": t} for n, t in (order or [])])
        layout.spec = cls._spec_fields(layout, partition_by or [])
        table = cls(spark, root)
        table._append_layout(layout)
        return table

    @staticmethod
    def _spec_fields(layout: Layout, partition_by) -> list[PartitionField]:
        out = []
        for p in partition_by:
            if isinstance(p, tuple):
                name, n = p
                src = layout.field_by_name(name)
                out.append(PartitionField(f"{name}_bucket", src["id"], f"bucket[{n}]"))
            else:
                src = layout.field_by_name(p)
                out.append(PartitionField(p, src["id"], "identity"))
        return out

    # --------------------------------------------------------------- metadata
    def layouts(self) -> list[Layout]:
        if self._layouts is None:
            rows = self.spark.read.schema(LAYOUT_SCHEMA).parquet(f"{self.root}/_layouts").collect()
            self._layouts = [Layout.from_json(r.doc) for r in sorted(rows, key=lambda r: r.layout_id)]
        return self._layouts

    def layout(self) -> Layout:
        return self.layouts()[-1]

    def schema_layout(self, schema_id: int) -> Layout:
        for lay in self.layouts():
            if lay.schema_id == schema_id:
                return lay
        raise KeyError(schema_id)

    def spec(self, spec_id: int) -> list[PartitionField]:
        for lay in self.layouts():
            if lay.spec_id == spec_id:
                return lay.spec
        raise KeyError(spec_id)

    def _append_layout(self, layout: Layout) -> None:
        n = len(self.layouts()) if Table.exists(self.spark, self.root) else 0
        local_rows(self.spark, [(n, layout.to_json())], LAYOUT_SCHEMA).write.mode("append").parquet(f"{self.root}/_layouts")
        self._layouts = None

    def _count_commit_files(self) -> int:
        fs, pattern = _hadoop_path(self.spark, f"{self.root}/_commits/part-*")
        return len(fs.globStatus(pattern) or ())

    def commits(self) -> list[dict]:
        if self._just_committed:  # the object knows its own commits; any others since have to be read
            self._just_committed = False
            if self._count_commit_files() != self._commit_files:
                self._commits = None
        if self._commits is None:
            path = f"{self.root}/_commits"
            self._commit_files = self._count_commit_files()
            if not self._commit_files:
                self._commits = []
            else:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()
                self._commits = sorted((r.asDict(recursive=True) for r in rows),
                                       key=lambda c: c["commit_id"])
        return self._commits

    def commit_log(self) -> DataFrame:
        """The commit rows as a DataFrame (one row per commit, expiry markers included)."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")

    def _expired_ids(self) -> set[int]:
        out: set[int] = set()
        for c in self.commits():
            out.update(c["expired"] or [])
        return out

    def versions(self) -> list[dict]:
        """Readable data commits, oldest first (expiry markers and expired commits left out)."""
        expired = self._expired_ids()
        return [c for c in self.commits() if c["operation"] != "expire" and c["commit_id"] not in expired]

    def head(self) -> dict | None:
        data = [c for c in self.commits() if c["operation"] != "expire"]
        return data[-1] if data else None

    def commit(self, commit_id: int) -> dict:
        if commit_id in self._expired_ids():
            raise VersionNotFound(f"version {commit_id} has expired")
        for c in self.commits():
            if c["commit_id"] == commit_id and c["operation"] != "expire":
                return c
        raise VersionNotFound(f"no version {commit_id}")

    def has_committed(self, source: str, batch: int) -> bool:
        return any(c["source"] == source and c["source_batch"] == batch for c in self.commits())

    def write_origin(self) -> dict[tuple[int, str], tuple[str | None, str | None]]:
        """(spec_id, write_id) -> (location, naming) for writes kept outside this root."""
        out = {}
        for c in self.commits():
            for w in c["added"] or []:
                if w.get("location") or w.get("naming"):
                    out[(w["spec_id"], w["write_id"])] = (w.get("location"), w.get("naming"))
        return out

    def live_writes(self, commit_id: int | None = None) -> list[tuple[int, str, int | None]]:
        """(spec_id, write_id, upto) entries making up a version (default: the head).

        ``upto`` is None for a whole write, else the greatest row tag read.
        """
        by_id = {c["commit_id"]: c for c in self.commits()}
        if commit_id is None:
            head = self.head()
            if head is None:
                return []
            commit_id = head["commit_id"]
        chain = []
        cur = by_id.get(commit_id)
        while cur is not None:
            chain.append(cur)
            if cur["operation"] == "rollback":
                break
            cur = by_id.get(cur["parent_id"]) if cur["parent_id"] is not None else None
        live: dict[tuple[int, str], int | None] = {}
        if chain and chain[-1]["operation"] == "rollback":
            for s_, w, u in self.live_writes(chain[-1]["base_id"]):
                live[(s_, w)] = u
            chain = chain[:-1]
        for c in reversed(chain):
            for w in c["removed"] or []:
                live.pop((w["spec_id"], w["write_id"]), None)
            for w in c["added"] or []:
                live[(w["spec_id"], w["write_id"])] = w.get("upto")
        return [(s_, w, u) for (s_, w), u in live.items()]

    # ------------------------------------------------------------------ write
    def new_write_id(self) -> str:
        return uuid.uuid4().hex[:20]

    def _physical(self, df: DataFrame, layout: Layout, spec: list[PartitionField],
                  write_col: Column | None, tag_col: Column | None = None) -> tuple[DataFrame, list[str]]:
        part_sources = {p.source_id for p in spec if p.transform == "identity"}
        cols = []
        for f in layout.fields:
            if f["id"] in part_sources:
                continue
            cols.append(F.col(f["name"]).cast(f["type"]).alias(f"f{f['id']}"))
        for i, o in enumerate(layout.order):
            # Only keyed tables need a value: rows written to others without one have none.
            c = F.col(o["name"]) if layout.key or o["name"] in df.columns else F.lit(None)
            cols.append(c.cast(o["type"]).alias(f"_o{i + 1}"))
        if tag_col is not None:
            cols.append(tag_col.cast("bigint").alias("_tag"))
        part_names = []
        for p in spec:
            src = next(f for f in layout.fields if f["id"] == p.source_id)
            c = F.col(src["name"]).cast(src["type"])
            if p.buckets is not None:
                c = bucket_of(c.cast("string"), p.buckets)
            elif src["type"] == "string":
                text, c = c, encode_partition_text(c)
                cols.append(F.when(c.startswith(_HASHED), text).alias(f"_long_{p.name}"))
            cols.append(c.alias(p.name))
            part_names.append(p.name)
        if write_col is not None:
            cols.insert(0, write_col.alias("write"))
        return df.select(*cols), part_names

    def stage(self, df: DataFrame, write_col: Column | None = None,
              write_ids: list[str] | None = None, tag_col: Column | None = None,
              max_records_per_file: int | None = None, bulk: bool = True,
              rows_per_task: int = ROWS_PER_TASK, folders_per_write: int = FOLDERS_PER_WRITE,
              copies: bool = False, persisted: bool = False) -> list[tuple[int, str]]:
        """Write data files without committing them; returns the writes made.

        With ``write_col`` each row goes to the write it names, one of
        ``write_ids`` (so one job can stage many commits); otherwise all rows
        form one new write.  Writes that received no rows are left out.

        ``copies`` says that ``df`` may hold a row several times, told by its
        hidden ordering columns; each is then written once.  ``persisted`` says
        that the caller keeps ``df``, so it needn't be kept a second time.
        """
        layout = self.layout()
        spec_id = layout.spec_id
        single = None
        if write_col is None:
            single = self.new_write_id()
            write_col = F.lit(single)
        phys, part_names = self._physical(df, layout, layout.spec, write_col, tag_col)
        texts = [p for p in layout.spec if self._is_text_level(p)]
        # Distribute by the partition values so each folder gets few files.
        # The default range-partitions on the values plus a row hash into tasks
        # of bounded size: every
        # task works, folders stay contiguous (about one file per folder), and
        # a hot value is spread over several tasks by the sampled bounds.
        # ``bulk=False`` rebalances instead and lets AQE size the tasks, which
        # suits large writes into few folders.
        kept = None
        by_range = bool(part_names) and bulk
        place = [f"_o{i + 1}" for i in range(len(layout.order))]
        if copies and not by_range:
            phys = phys.dropDuplicates(place)
        if by_range and not persisted:
            # The range bounds are sampled from the input; persisting it
            # keeps that pass from computing the input a second time.
            kept = phys = phys.persist(StorageLevel.MEMORY_AND_DISK)
        crowded: list[str] = []
        if texts or by_range:
            rows, *folders = phys.agg(F.count(F.lit(1)), *[
                F.approx_count_distinct(F.struct(*[p.name for p in texts[:i]])) for i in range(1, len(texts) + 1)]).first()
            crowded = [p.name for p, n in zip(texts, folders) if n > folders_per_write]
        # Levels with too many values keep them in the files, sorted.
        for name in crowded:
            whole = F.coalesce(F.col(f"_long_{name}"), decode_partition_text(F.col(name)))
            phys = phys.withColumns({f"_long_{name}": whole, name: F.lit(_HASHED)})
        inner = [f"_long_{name}" for name in crowded]
        if by_range:
            n = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))
            if copies:  # they agree in the columns that give the bounds, so each task drops its own
                bounds = ["write"] * (single is None) + part_names + inner + place
                phys = phys.repartitionByRange(n, *bounds).dropDuplicates(bounds)
            else:
                tiebreak = F.xxhash64(*[F.col(c) for c in phys.columns])
                phys = phys.repartitionByRange(n, "write", *part_names, *inner, tiebreak)
        elif part_names:
            phys = phys.hint("rebalance", "write", *part_names)
        if inner or tag_col is not None:
            phys = phys.sortWithinPartitions("write", *part_names, *inner, *(["_tag"] if tag_col is not None else []))
        writer = phys.write.mode("append").partitionBy("write", *part_names)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        try:
            writer.parquet(self.spec_dir(spec_id))
        finally:
            if kept is not None:
                kept.unpersist()
        staged = [(spec_id, w) for w in ([single] if single is not None else write_ids or [])
                  if path_exists(self.spark, self.write_dir(spec_id, w))]
        self._staged.update(staged)
        self._with_long_texts.update(w for w in staged if self._has_hashed_folders(*w))
        return staged

    def _is_text_level(self, p: PartitionField) -> bool:
        return p.transform == "identity" and self.layout().field_by_name(self._field_name(p.source_id))["type"] == "string"

    def _has_hashed_folders(self, spec_id: int, write_id: str) -> bool:
        mark = "".join(f"%{ord(c):02X}" for c in _HASHED)  # as Spark writes control characters in folder names
        for depth, p in enumerate(self.spec(spec_id)):
            fs, pattern = _hadoop_path(self.spark, f"{self.write_dir(spec_id, write_id)}/{'*/' * depth}{p.name}={mark}*")
            if p.transform == "identity" and fs.globStatus(pattern):
                return True
        return False

    def commit_writes(self, operation: str, added: list[tuple[int, str]] = (),
                      removed: list[tuple[int, str]] = (), source: str | None = None,
                      source_batch: int | None = None, base_id: int | None = None,
                      parent_id: int | None = -1, committed_at: _dt.datetime | None = None,
                      summary: dict | None = None, expired: list[int] | None = None) -> int:
        """Append one commit row; returns its id."""
        return self.commit_many([dict(operation=operation, added=added, removed=removed,
                                      source=source, source_batch=source_batch, base_id=base_id,
                                      parent_id=parent_id, committed_at=committed_at,
                                      summary=summary, expired=expired)])[0]

    def commit_many(self, specs: list[dict]) -> list[int]:
        """Append several commits in order, each the child of the previous one."""
        commits = self.commits()
        next_id = (commits[-1]["commit_id"] + 1) if commits else 1
        head = self.head()
        parent = head["commit_id"] if head else None
        schema_id, stored = self.layout().schema_id, T.TimestampType()
        rows, ids = [], []
        for s in specs:
            pid = parent if s.get("parent_id", -1) == -1 else s["parent_id"]
            when = s.get("committed_at") or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            when = stored.fromInternal(stored.toInternal(when))  # as it is read back
            rows.append((next_id, pid, s["operation"], when, s.get("source"), s.get("source_batch"),
                         schema_id, s.get("base_id"),
                         [{"spec_id": a[0], "write_id": a[1], "upto": a[2] if len(a) > 2 else None,
                           "location": a[3] if len(a) > 3 else None,
                           "naming": a[4] if len(a) > 4 else "long" if (a[0], a[1]) in self._with_long_texts else None}
                          for a in s.get("added") or []],
                         [{"spec_id": a[0], "write_id": a[1]} for a in s.get("removed") or []],
                         s.get("expired"), s.get("summary") or {}, s.get("erased")))
            ids.append(next_id)
            if s["operation"] != "expire":
                parent = next_id
            next_id += 1
        local_rows(self.spark, rows, COMMIT_SCHEMA).write.mode("append").parquet(f"{self.root}/_commits")
        self._commits = commits + [dict(zip(COMMIT_SCHEMA.names, row)) for row in rows]
        self._commit_files += 1
        self._just_committed = True
        self.made |= self._staged & {(a[0], a[1]) for s in specs for a in s.get("added") or []}
        return ids

    def append(self, df: DataFrame, source: str | None = None, source_batch: int | None = None,
               operation: str = "append", committed_at: _dt.datetime | None = None,
               bulk: bool = True, summary: dict | None = None, copies: bool = False, persisted: bool = False) -> int | None:
        """Write ``df`` and commit it as one new version.

        A (source, batch) pair that is already committed is skipped and
        returns None, which makes replayed stream batches harmless.
        ``copies`` and ``persisted`` are those of ``stage``.
        """
        if source is not None and source_batch is not None and self.has_committed(source, source_batch):
            return None
        added = self.stage(df, bulk=bulk, copies=copies, persisted=persisted)
        return self.commit_writes(operation, added=added, source=source, source_batch=source_batch,
                                  committed_at=committed_at, summary=summary)

    # ------------------------------------------------------------------- read
    def _scan_spec(self, spec_id: int, writes: list[tuple[str, int | None]], layout: Layout,
                   hidden: bool, base: str | None = None, naming: str | None = None) -> DataFrame:
        spec = self.spec(spec_id)
        by_source = {p.source_id: p for p in spec if p.transform == "identity"}
        all_fields = {}
        for lay in self.layouts():
            for f in lay.fields:
                all_fields[f["id"]] = f
        adopted = {int(k): v for k, v in (self.layouts()[0].__dict__.get("adopted_names") or {}).items()}
        phys = (lambda fid: adopted.get(fid, f"_absent_{fid}")) if naming == "names" else (lambda fid: f"f{fid}")
        read_fields = []
        for fid, f in sorted(all_fields.items()):
            if fid not in by_source:
                read_fields.append(T.StructField(phys(fid), T._parse_datatype_string(f["type"])))
        lay0 = self.layout()
        for i, o in enumerate(lay0.order):
            read_fields.append(T.StructField(f"_o{i + 1}", T._parse_datatype_string(o["type"])))
        read_fields.append(T.StructField("_tag", T.LongType()))
        if naming != "names":
            read_fields.append(T.StructField("write", T.StringType()))
        for p in spec:
            src = all_fields[p.source_id]
            typ = T.IntegerType() if p.buckets is not None else T._parse_datatype_string(src["type"])
            if naming == "long" and p.buckets is None:
                read_fields.append(T.StructField(f"_long_{p.name}", T.StringType()))
            read_fields.append(T.StructField(p.name, typ))
        base = base or self.spec_dir(spec_id)
        paths = [base] if naming == "names" else [f"{base}/write={w}" for w, _ in writes]
        df = (self.spark.read.schema(T.StructType(read_fields))
              .option("basePath", base)
              .parquet(*paths))
        if naming == "names":
            df = df.withColumn("write", F.lit(writes[0][0]))
        whole = [w for w, u in writes if u is None]
        cond = F.col("write").isin(whole) if whole else F.lit(False)
        for w, u in writes:
            if u is not None:
                cond = cond | ((F.col("write") == w) & (F.col("_tag") <= u))
        if len(whole) != len(writes):
            df = df.where(cond)
        erased = [path for c in self.commits() for path in c["erased"] or []]
        if erased:
            df = df.where(~F.col("_metadata.file_path").isin(erased))
        long_texts = {p.name for p in by_source.values() if naming == "long" and all_fields[p.source_id]["type"] == "string"}
        cols = []
        for f in layout.fields:
            p = by_source.get(f["id"])
            if p is None:
                cols.append(F.col(phys(f["id"])).alias(f["name"]))
            elif f["type"] == "string" and naming != "names":
                cols.append(decode_partition_text(F.col(p.name)).alias(f["name"]))
            else:
                cols.append(F.col(p.name).alias(f["name"]))
        if hidden:
            cols += [F.col(f"_o{i + 1}") for i in range(len(lay0.order))]
            cols += [F.col("write").alias("_write"), F.lit(spec_id).alias("_spec"), F.col("_tag")]
            cols += [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_file_size")]
            cols += [F.col(p.name).alias(f"_part_{p.name}") for p in spec if p.buckets is not None]
        if not long_texts:
            return df.select(*cols)
        # A branch for each choice of levels whose values stand in the files, so that filters on
        # the others still prune folders, and those on these reach the files' bounds.
        branches = [(df, cols)]
        for name in sorted(long_texts):
            hashed = F.coalesce(F.col(name).startswith(_HASHED), F.lit(False))
            at = next((i for i, f in enumerate(layout.fields) if f["id"] in by_source and by_source[f["id"]].name == name), None)
            in_files = lambda c: c if at is None else c[:at] + [F.col(f"_long_{name}").alias(layout.fields[at]["name"])] + c[at + 1:]
            branches = [b for rows, c in branches for b in ((rows.where(~hashed), c), (rows.where(hashed), in_files(c)))]
        return reduce(lambda a, b: a.union(b), [rows.select(*c) for rows, c in branches])

    def _empty(self, layout: Layout, hidden: bool) -> DataFrame:
        fields = list(layout.struct().fields)
        if hidden:
            for i, o in enumerate(self.layout().order):
                fields.append(T.StructField(f"_o{i + 1}", T._parse_datatype_string(o["type"])))
            fields += [T.StructField("_write", T.StringType()), T.StructField("_spec", T.IntegerType()),
                       T.StructField("_tag", T.LongType()), T.StructField("_file", T.StringType()),
                       T.StructField("_file_size", T.LongType())]
        return self.spark.createDataFrame([], T.StructType(fields))

    def scan(self, version: int | None = None, own_schema: bool = False,
             hidden: bool = False, bucket: dict[str, int] | None = None) -> DataFrame:
        """Stored rows of a version (default: head), without collapsing keys.

        The current schema is used unless ``own_schema`` asks for the schema
        the version was written under.  ``bucket`` maps a bucketed column to
        a bucket number, pruning to that bucket's folders.
        """
        commit = self.commit(version) if version is not None else self.head()
        cache_key = (commit["commit_id"] if commit else None, own_schema, hidden,
                     tuple(sorted((bucket or {}).items())), len(self.layouts()))
        if cache_key not in self._scans:
            self._scans[cache_key] = self._scan(commit, own_schema, hidden, bucket)
        return self._scans[cache_key]

    def _scan(self, commit: dict | None, own_schema: bool, hidden: bool,
              bucket: dict[str, int] | None) -> DataFrame:
        layout = self.layout()
        if own_schema and commit is not None:
            layout = self.schema_layout(commit["schema_id"])
        if commit is None:
            return self._empty(layout, hidden)
        writes = self.live_writes(commit["commit_id"])
        if not writes:
            return self._empty(layout, hidden)
        origin = self.write_origin()
        groups: dict[tuple, list[tuple[str, int | None]]] = {}
        for s_, w, u in writes:
            loc, naming = origin.get((s_, w), (None, None))
            groups.setdefault((loc or self.spec_dir(s_), s_, naming), []).append((w, u))
        parts = []
        for (base, spec_id, naming), ws in sorted(groups.items(), key=lambda kv: (kv[0][0], kv[0][1], kv[0][2] or "")):
            df = self._scan_spec(spec_id, ws, layout, hidden or bool(bucket), base=base, naming=naming)
            if bucket:
                for colname, b in bucket.items():
                    pf = next((p for p in self.spec(spec_id)
                               if p.buckets is not None and
                               self._field_name(p.source_id) == colname), None)
                    if pf is not None:
                        df = df.where(F.col(f"_part_{pf.name}") == b)
                if not hidden:
                    df = df.select(*[f["name"] for f in layout.fields])
            parts.append(df)
        return reduce(lambda a, b: a.unionByName(b), parts)

    def stored_rows(self, columns: list[str]) -> DataFrame:
        """``columns`` (hidden ones too) of all rows in the table's own folders, whichever versions show them."""
        parts = []
        for folder in list_children(self.spark, self.data_dir):
            spec_id = int(folder.removeprefix("spec="))
            writes = [(w.removeprefix("write="), None) for w in list_children(self.spark, self.spec_dir(spec_id))
                      if w.startswith("write=")]
            if writes:
                parts.append(self._scan_spec(spec_id, writes, self.layout(), hidden=True, naming="long").select(*columns))
        return reduce(lambda a, b: a.union(b), parts) if parts else self._empty(self.layout(), True).select(*columns)

    def _field_name(self, field_id: int) -> str:
        for lay in reversed(self.layouts()):
            for f in lay.fields:
                if f["id"] == field_id:
                    return f["name"]
        raise KeyError(field_id)

    def needs_collapse(self, version: int | None = None) -> bool:
        lay = self.layout()
        if not lay.key:
            return False
        commit = self.commit(version) if version is not None else self.head()
        if commit is None:
            return False
        # A compaction replaces all rows by one per key, and NEW_KEYS adds none that the version before had.
        distinct = {(w["spec_id"], w["write_id"]) for c in self.commits()
                    if c["operation"] == "compact" or NEW_KEYS.items() <= (c["summary"] or {}).items() for w in c["added"] or []}
        return not all((s, w) in distinct for s, w, _ in self.live_writes(commit["commit_id"]))

    def read(self, version: int | None = None, own_schema: bool = False,
             bucket: dict[str, int] | None = None) -> DataFrame:
        """Current rows of a version: for keyed tables, one row per key."""
        lay = self.layout()
        if not lay.key or not self.needs_collapse(version):
            return self.scan(version, own_schema, bucket=bucket)
        rows = self.scan(version, own_schema, hidden=True, bucket=bucket)
        names = [f["name"] for f in (self.schema_layout(self.commit(version)["schema_id"]).fields
                                     if own_schema and version is not None else lay.fields)]
        return latest_rows(rows, lay.key, [f"_o{i + 1}" for i in range(len(lay.order))]).select(*names)

    def read_with_order(self, version: int | None = None) -> DataFrame:
        """Current rows of a keyed table with its ordering columns, for rewrites."""
        lay = self.layout()
        rows = self.scan(version, hidden=True)
        order = [f"_o{i + 1}" for i in range(len(lay.order))]
        if self.needs_collapse(version):
            rows = latest_rows(rows, lay.key, order)
        return rows.select(*[f["name"] for f in lay.fields],
                           *[F.col(o).alias(spec["name"]) for o, spec in zip(order, lay.order)])

    # ---------------------------------------------------------- copies, adoption
    def clone(self, new_root: str) -> "Table":
        """A metadata-only copy: same versions and layouts, data files shared.

        The copy's commits point at this table's write folders; the copy
        writes only under its own root and never deletes the shared files.
        """
        src_dir = self.data_dir
        self.spark.read.schema(LAYOUT_SCHEMA).parquet(f"{self.root}/_layouts") \
            .coalesce(1).write.parquet(f"{new_root}/_layouts")
        fix = F.transform("added", lambda w: w.withField(
            "location", F.coalesce(w["location"], F.concat(F.lit(f"{src_dir}/spec="), w["spec_id"].cast("string")))))
        if self.commits():
            self.commit_log().withColumn("added", fix).coalesce(1).write.parquet(f"{new_root}/_commits")
        return Table(self.spark, new_root)

    @classmethod
    def adopt(cls, spark: SparkSession, root: str, folder: str, partition_by: list[str] | None = None,
              schema: str | None = None) -> "Table":
        """Register a bare folder of Spark-written Parquet files as a table, without rewriting.

        Commit 1 holds the files as they are.  A folder that already is a
        table root is opened unchanged.  ``schema`` (DDL) states the columns'
        types; without one the files tell them, and partition columns, whose
        types folder names can't tell, are strings.
        """
        if cls.exists(spark, folder):
            return cls(spark, folder)
        if cls.exists(spark, root):
            return cls(spark, root)
        partition_by = partition_by or []
        found = T._parse_datatype_string(schema) if schema else spark.read.option("basePath", folder).parquet(folder).schema
        data_cols = [f for f in found.fields if f.name not in partition_by]
        part_cols = [found[p] if schema else T.StructField(p, T.StringType()) for p in partition_by]
        ordered = data_cols + part_cols
        fields = [{"id": i + 1, "name": f.name, "type": f.dataType.simpleString()} for i, f in enumerate(ordered)]
        layout = Layout(schema_id=0, spec_id=0, fields=fields, spec=[], last_field_id=len(fields),
                        adopted_names={str(f["id"]): f["name"] for f in fields})
        layout.spec = cls._spec_fields(layout, partition_by)
        table = cls(spark, root)
        table._append_layout(layout)
        table.commit_writes("adopt", added=[(0, "adopted", None, folder.rstrip("/"), "names")])
        return table

    # ------------------------------------------------------------ time travel
    def rollback_to(self, commit_id: int, committed_at: _dt.datetime | None = None) -> int:
        """Make an earlier version current again, as a new 'rollback' commit."""
        self.commit(commit_id)
        return self.commit_writes("rollback", base_id=commit_id, parent_id=commit_id,
                                  committed_at=committed_at)

    def version_at(self, ts: _dt.datetime) -> int:
        """The ancestor of the head with the latest commit time strictly before ``ts``."""
        by_id = {c["commit_id"]: c for c in self.commits()}
        cur = self.head()
        best = None
        while cur is not None:
            if cur["operation"] != "rollback" and cur["committed_at"] < ts:
                if best is None or cur["committed_at"] > best["committed_at"]:
                    best = cur
            cur = by_id.get(cur["parent_id"]) if cur["parent_id"] is not None else None
        if best is None:
            raise VersionNotFound(f"no version before {ts}")
        return best["commit_id"]

    def rollback_to_time(self, ts: _dt.datetime) -> int:
        return self.rollback_to(self.version_at(ts))

    # -------------------------------------------------------------- evolution
    def add_column(self, name: str, sql_type: str) -> None:
        """Add a column with a new field id; existing rows read NULL.  No new version."""
        lay = Layout.from_json(self.layout().to_json())
        if any(f["name"] == name for f in lay.fields):
            raise ValueError(f"column {name!r} exists")
        lay.last_field_id += 1
        lay.fields.append({"id": lay.last_field_id, "name": name, "type": sql_type})
        lay.schema_id = max(x.schema_id for x in self.layouts()) + 1
        self._append_layout(lay)

    def rename_column(self, old: str, new: str) -> None:
        lay = Layout.from_json(self.layout().to_json())
        lay.field_by_name(old)["name"] = new
        if lay.key:
            lay.key = [new if k == old else k for k in lay.key]
        lay.schema_id = max(x.schema_id for x in self.layouts()) + 1
        self._append_layout(lay)

    def drop_column(self, name: str) -> None:
        lay = Layout.from_json(self.layout().to_json())
        f = lay.field_by_name(name)
        if any(p.source_id == f["id"] for p in lay.spec):
            raise ValueError(f"column {name!r} is a partition source")
        lay.fields = [x for x in lay.fields if x["name"] != name]
        lay.schema_id = max(x.schema_id for x in self.layouts()) + 1
        self._append_layout(lay)

    def set_partitioning(self, partition_by: list[str | tuple[str, int]]) -> None:
        """New writes use a new partition layout; existing files stay as written."""
        lay = Layout.from_json(self.layout().to_json())
        lay.spec = self._spec_fields(lay, partition_by)
        lay.spec_id = max(x.spec_id for x in self.layouts()) + 1
        self._append_layout(lay)

    def add_partition_field(self, column: str, buckets: int | None = None) -> None:
        current = [self._spec_entry(p) for p in self.layout().spec]
        self.set_partitioning(current + [(column, buckets) if buckets else column])

    def drop_partition_field(self, name: str) -> None:
        current = [self._spec_entry(p) for p in self.layout().spec if p.name != name]
        self.set_partitioning(current)

    def _spec_entry(self, p: PartitionField):
        src = self._field_name(p.source_id)
        return (src, p.buckets) if p.buckets is not None else src

    def schemas(self) -> DataFrame:
        """One row per schema version and column: schema_id, position, name, type, field_id."""
        seen, rows = set(), []
        for lay in self.layouts():
            if lay.schema_id in seen:
                continue
            seen.add(lay.schema_id)
            for pos, f in enumerate(lay.fields, start=1):
                rows.append((lay.schema_id, pos, f["name"], f["type"].upper()
                             if f["type"] != "timestamp_ntz" else "TIMESTAMP_NTZ", f["id"]))
        return self.spark.createDataFrame(
            rows, "schema_id int, position int, name string, type string, field_id int")


def latest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` columns.

    Planned as a window with a per-key limit of one, which Spark applies
    before the shuffle as well as after it.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
