"""Row sampling keys derived from hashes of ids, repeatable in any engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """First eight hex digits of md5(text) read as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_test_row(id_col: Column | str, buckets: int = 5) -> Column:
    """Holdout rule: a row is a test row when md5-prefix(id) mod ``buckets`` is 0.

    Depends on the id alone, so it is independent of partitioning and order.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return (md5_prefix_int(c.cast("string")) % buckets) == 0
