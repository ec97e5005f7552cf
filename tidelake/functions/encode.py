"""JSON encoding of trade rows, the inverse of the tolerant decoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_FIELDS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def trade_json(fields: list[str] | None = None) -> Column:
    """One JSON object per row: NULL fields are omitted, strings escaped, numbers as
    JSON numbers and trade_time as ISO-8601 text with six fraction digits."""
    cols = [F.col(c) for c in (fields or TRADE_FIELDS)]
    return F.to_json(F.struct(*cols), {"timestampNTZFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"})
