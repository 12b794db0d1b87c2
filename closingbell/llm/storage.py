"""Intermediate tables in the cluster's shared folder, and joins that check a side's size first."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.sources.tables import shared_root

#: A side of at most this many short rows (keys and numbers) is broadcast.
BROADCAST_ROWS = 500_000


def fresh_folder(df: DataFrame, label: str) -> str:
    """A new path in the shared folder; what is written there stays until an operator clears it."""
    return f"{shared_root(df.sparkSession)}/closingbell/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows, written once as Parquet where every executor can read them again."""
    path = fresh_folder(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def listed_join(df: DataFrame, listed: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is (or, with left_anti, is not) in the stored table ``listed``.

    ``df`` is not shuffled while the list is short.
    """
    short = listed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(listed) if short else listed, on, how)
