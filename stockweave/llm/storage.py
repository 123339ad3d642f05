"""Cut lineage into the session's shared checkpoint folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and stored where every executor can read them again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes up to which the session broadcasts a join side; negative if it never does."""
    number, unit = re.match(r"(-?\d+)\s*([kmgt]?)", spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def join_side(side: DataFrame, row_bytes: int) -> DataFrame:
    """The same rows, computed once, and broadcast in joins only if they fit the session's limit.

    ``row_bytes`` is the most that one row takes. A larger side is joined by a shuffle.
    """
    side = saved(side)
    return F.broadcast(side) if side.count() * row_bytes <= broadcast_limit(side.sparkSession) else side
