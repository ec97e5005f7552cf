"""Keyed-table operations: change feeds and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.table import Table, latest_rows


def changelog(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Row changes turning ``before`` into ``after`` (one row per key in each).

    'insert' for a new key, 'delete' for a vanished one, and 'update_before'
    plus 'update_after' when any column differs (NULL equals NULL).  Planned
    as one full outer join on the key.
    """
    cols = [c for c in after.columns if c not in key]
    b = before.select(*key, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*key, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    joined = b.join(a, key, "full_outer")
    same = F.col("_b").eqNullSafe(F.col("_a"))
    kinds = (F.when(F.col("_in_b").isNull(), F.array(F.lit("insert")))
             .when(F.col("_in_a").isNull(), F.array(F.lit("delete")))
             .when(~same, F.array(F.lit("update_before"), F.lit("update_after")))
             .otherwise(F.array()))
    exploded = joined.select(*key, "_a", "_b", F.explode(kinds).alias("change_type"))
    row = F.when(F.col("change_type").isin("insert", "update_after"), F.col("_a")).otherwise(F.col("_b"))
    return exploded.select("change_type", *key, *[row.getField(c).alias(c) for c in cols])


def rewrite_current(table: Table, **commit) -> int:
    """Write the current rows anew, one per key, and commit them in place of all earlier writes."""
    removed = [(s, w) for s, w, _ in table.live_writes()]
    added = table.stage(table.read_with_order(), bulk=True)
    return table.commit_writes("compact", added=added, removed=removed, **commit)


def compacted_writes(table: Table) -> list[str]:
    """The writes holding what the last full compaction wrote, copies that an erasure made of them included."""
    writes: list[str] = []
    for c in table.commits():
        if c["operation"] == "compact":
            writes = [w["write_id"] for w in c["added"]]
        elif c["operation"] == "erase" and "compacted" in c["summary"]:
            writes.append(c["summary"]["compacted"])
    return writes


def changes_since_compaction(table: Table) -> DataFrame:
    """Net row changes since the last full compaction, or since the table was empty.

    The compacted rows are still part of the current version, so earlier
    versions may have expired.  Only keys written since then are compared.
    """
    layout, base_writes = table.layout(), compacted_writes(table)
    order, key = [f"_o{i + 1}" for i in range(len(layout.order))], layout.key
    rows = table.scan(hidden=True)
    written_since = ~F.col("_write").isin(base_writes) if base_writes else F.lit(True)
    touched = rows.where(written_since).select(*key).distinct()
    rows = rows.join(touched, key, "left_semi")
    names = [f["name"] for f in layout.fields]
    return changelog(rows.where(~written_since).select(*names), latest_rows(rows, key, order).select(*names), key)


def compact_keyed(table: Table, changelog_root: str | None = None) -> tuple[int, DataFrame]:
    """Rewrite the keyed table's current rows, one per key, as a 'compact' version.

    Superseded versions are physically discarded from the new files, so
    later reads need no collapsing and partition filters prune again.  The
    compaction's changelog is returned (against the previous compaction that
    the current version descends from, or the empty table if none is left,
    as after its expiry) and, with ``changelog_root``, written there.
    """
    readable, at = {v["commit_id"]: v for v in table.versions()}, table.head()
    while at is not None and at["operation"] != "compact":
        at = readable.get(at["parent_id"])
    before = (table.read(at["commit_id"]) if at is not None
              else table._empty(table.layout(), False))
    cid = rewrite_current(table)
    log = changelog(before, table.read(cid), table.layout().key)
    if changelog_root:
        log.write.mode("append").parquet(f"{changelog_root}/commit={cid}")
    return cid, log
