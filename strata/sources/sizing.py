"""Size checks before a broadcast.

A side is broadcast only after counting it: small sides skip the shuffle,
anything larger falls back to Spark's shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workdir import shared_dir

# Rows up to which a side is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    With ``materialize`` the side is first checkpointed to the shared folder,
    so counting it and joining it do not compute it twice; use it for sides
    derived from large inputs.
    """
    if materialize:
        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
