"""An index of where each key of a keyed table stands now.

Until a compaction, a key's versions may lie in several partitions, and only
the latest counts.  The index says which partition holds it, so a lookup by
partition and key reads one bucket of one partition, or nothing.  It is a
small keyed table of its own, in buckets of the key, and takes in only what was
written since its last refresh.  Who erases keys from the table erases them
from the index as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.bucket import bucket_of_value
from tidelake.operators.table import Table, latest_rows


def create_places(table: Table, root: str, partition: str, buckets: int) -> Table:
    """An empty index of ``table``'s one key column and the column ``partition``; an existing one is opened."""
    layout, [key] = table.layout(), table.layout().key
    columns = ", ".join(f"`{name}` {layout.field_by_name(name)['type']}" for name in (key, partition))
    return Table.create(table.spark, root, columns, partition_by=[(key, buckets)], key=[key],
                        order=[(o["name"], o["type"]) for o in layout.order])


def refresh_places(table: Table, places: Table) -> int | None:
    """Bring the index up to the table's current version, which is returned (None for an empty table).

    Rows of new writes are added.  If a write that the index took in is gone,
    as after a rollback or a compaction, the index is built anew.
    """
    head, taken_in = table.head(), [c["source_batch"] for c in places.commits() if c["source_batch"] is not None]
    if head is None or head["commit_id"] in taken_in[-1:]:
        return head and head["commit_id"]
    live = set(table.live_writes())
    # Writes are immutable, so those of the version that the index last took in are in it.
    before = set(table.live_writes(taken_in[-1])) if taken_in else set()
    anew = not taken_in or not before <= live
    columns = [f["name"] for f in places.layout().fields]
    order = [f"_o{i}" for i in range(1, len(table.layout().order) + 1)]
    hidden = [o["name"] for o in table.layout().order]
    if anew:
        rows = table.read_with_order().select(*columns, *hidden)
    else:
        rows = table.scan(hidden=True).where(F.col("_write").isin([w for _, w, _ in live - before]))
        rows = latest_rows(rows, columns[:1], order).select(*columns, *[F.col(c).alias(name) for c, name in zip(order, hidden)])
    places.commit_writes("compact" if anew else "upsert", added=places.stage(rows), source=table.root,
                         source_batch=head["commit_id"],
                         removed=[(s, w) for s, w, _ in places.live_writes()] if anew else [])
    return head["commit_id"]


def lookup(table: Table, places: Table, buckets: int, partition_value: str | None, key_value: str) -> DataFrame:
    """The current row with this key if it stands in this partition, else no row.

    Both tables have ``buckets`` buckets of the key.
    """
    version = refresh_places(table, places)
    key, partition = [f["name"] for f in places.layout().fields]
    bucket = {key: bucket_of_value(key_value, buckets)}
    names = [f["name"] for f in table.layout().fields]
    place = places.read(bucket=bucket).where(F.col(key) == key_value).first()
    if place is None or place[partition] != partition_value:
        return table.spark.createDataFrame([], table.layout().struct())
    # The latest version stands here, so the latest of those that stand here is the key's latest.
    here = F.col(partition).eqNullSafe(F.lit(partition_value))
    rows = table.scan(version, hidden=True, bucket=bucket).where(here & (F.col(key) == key_value))
    return latest_rows(rows, [key], [f"_o{i}" for i in range(1, len(table.layout().order) + 1)]).select(*names)
