"""Erasing rows for good, as privacy requests demand.

Files that hold none of the erased rows stay as they are.  The others are
found by their key column alone, whichever versions show them; what else they
hold is written anew.  One commit takes them out of the table and expires every
version that read them, so no reader sees a half-erased state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.keyed import compacted_writes
from tidelake.operators.maintenance import _walk
from tidelake.operators.table import Table, _hadoop_path


def erase(table: Table, keys: DataFrame) -> list[str]:
    """Erase the rows whose value in the column of ``keys`` is one of its values, compared exactly.

    NULL matches nothing.  Nothing is committed when no file holds such a row.
    Files that this table object wrote are deleted; returned are the paths of
    those from earlier runs, which no version reads any more and which the
    operator has to delete.  A new checkpoint that reads the log from its start
    would bring erased trades back; a job's own checkpoint doesn't.
    """
    if any(location for location, _ in table.write_origin().values()):
        raise ValueError("erase in the table that owns the files, not in one that shares them")
    [key] = keys.columns
    keys = keys.where(F.col(key).isNotNull()).distinct().persist()
    try:
        return _erase(table, keys, key)
    finally:
        keys.unpersist()


def _erase(table: Table, keys: DataFrame, key: str) -> list[str]:
    # One row per file: the table's commits and Spark's own listing of it are no smaller.
    holding = (table.stored_rows([key, "_spec", "_write", "_file"]).join(keys, key, "left_semi")
               .select("_spec", "_write", "_file").distinct().collect())
    if not holding:
        return []
    files: dict[tuple[int, str], list[str]] = {}
    for row in holding:
        files.setdefault((row["_spec"], row["_write"]), []).append(row["_file"])

    current = {(s, w) for s, w, _ in table.live_writes()}
    erased = [path for paths in files.values() for path in paths]
    added, summary = [], {}
    if current & files.keys():
        layout = table.layout()
        columns = [f["name"] for f in layout.fields] + [F.col(f"_o{i}").alias(o["name"]) for i, o in enumerate(layout.order, 1)]
        shown = table.scan(hidden=True).where(F.col("_file").isin(erased))
        rest = shown.join(keys, key, "left_anti")
        # What a compaction wrote stays apart, since later changes are told against it.
        compacted = F.col("_write").isin(compacted_writes(table))
        copies = table.stage(rest.where(compacted).select(*columns)) if compacted_writes(table) else []
        summary = {"compacted": write for _, write in copies}
        added = copies + table.stage(rest.where(~compacted).select(*columns))
    emptied = [w for w, paths in files.items() if w in current and len(paths) == _data_files(table, *w)]
    table.commit_many([{"operation": "erase", "added": added, "removed": emptied, "erased": erased, "summary": summary},
                       {"operation": "expire", "expired": _versions_reading(table, set(files)), "parent_id": None}])
    return _delete_own(table, files)


def _data_files(table: Table, spec_id: int, write_id: str) -> int:
    gone = {path.rsplit("/write=", 1)[1] for c in table.commits() for path in c["erased"] or []}
    names = [f.getPath().toUri().getRawPath().rsplit("/write=", 1)[1]
             for f in _walk(*_hadoop_path(table.spark, table.write_dir(spec_id, write_id)))]
    return sum(name.endswith(".parquet") and name not in gone for name in names)


def _versions_reading(table: Table, writes: set[tuple[int, str]]) -> list[int]:
    """Readable versions that show any of ``writes``, in one pass over the commits."""
    of = lambda entries: {(w["spec_id"], w["write_id"]) for w in entries or []} & writes
    shown: dict[int | None, set] = {None: set()}
    for c in table.commits():
        if c["operation"] != "expire":
            before = shown[c["base_id"] if c["operation"] == "rollback" else c["parent_id"]]
            shown[c["commit_id"]] = (before - of(c["removed"])) | of(c["added"])
    return [c["commit_id"] for c in table.versions() if shown[c["commit_id"]]]


def _delete_own(table: Table, files: dict[tuple[int, str], list[str]]) -> list[str]:
    left, jvm = [], table.spark._jvm
    for write, paths in files.items():
        for path in paths:
            if write not in table.made:
                left.append(path)
                continue
            file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
            if not file.getFileSystem(table.spark._jsc.hadoopConfiguration()).delete(file, False):
                raise FileNotFoundError(path)
    return left
