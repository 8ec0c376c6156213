"""Keyed upserts on plain DataFrames.

``MERGE INTO`` needs a transactional table format. These operators express
the same result with joins and windows so they run on any Spark source:

* :func:`upsert` merges one source batch into a target table.
* :func:`fold_latest` replays many batches at once: for every non-null key
  the row of the newest batch wins, and rows with a null key (which never
  match anything) are all kept. Folding N batches this way is one shuffle on
  the key instead of N sequential merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMBIGUOUS_MATCH = "upsert: several source rows match one stored row"


def any_null(keys: Sequence[str]) -> Column:
    """True when any of the key columns is null."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def fail_when(cond: Column, message: str) -> Column:
    """A filter predicate that is always true but fails the job where ``cond`` holds."""
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(F.lit(True))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``, last write wins.

    A stored row whose key equals a source row's key takes all of that source
    row's values; other source rows are inserted and nothing is deleted. Keys
    compare with ``=``, so a null key never matches. The job fails if several
    source rows share a key that matches a stored row.
    """
    keys = list(keys)
    cols = target.columns
    source = source.select(*cols)
    src_valid = source.filter(~any_null(keys))
    src_counts = src_valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_src_rows"))
    stored_keys = target.filter(~any_null(keys)).select(*keys).distinct()

    kept = target.join(src_counts.select(*keys), keys, "left_anti")
    matched = (
        target.filter(~any_null(keys))
        .join(src_counts, keys)
        .filter(fail_when(F.col("_src_rows") > 1, AMBIGUOUS_MATCH))
    )
    updated = matched.select(*keys).join(src_valid, keys).select(*cols)
    inserted = source.join(stored_keys, keys, "left_anti").select(*cols)
    return kept.unionByName(updated).unionByName(inserted)


def fold_latest(
    batches: DataFrame, keys: Sequence[str], order: str, row_id: Sequence[str] = ()
) -> DataFrame:
    """Replay keyed batches in ``order``: the newest row per non-null key wins.

    ``batches`` holds the rows of many batches, tagged by the ``order`` column
    (for example the run's arrival time). Each key occurs at most once per
    batch. Rows with a null key never match, so every one of them is kept.
    The result equals applying :func:`upsert` batch after batch to an empty
    table, in one pass and one shuffle on the key; Spark plans the rank
    filter as a per-partition group limit ahead of the shuffle.

    ``row_id`` names columns that, with ``order``, identify a null-key row;
    each such row then forms its own window partition instead of all null
    keys piling into one task. Without it, null-key rows are kept through a
    separate branch.
    """
    keys = list(keys)
    null_key = any_null(keys)
    if row_id:
        spread = [F.when(null_key, F.col(c)).alias(f"_spread_{i}") for i, c in enumerate([order, *row_id])]
        w = Window.partitionBy(*keys, *spread).orderBy(F.col(order).desc())
        return batches.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    latest = (
        batches.filter(~null_key)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
    return latest.unionByName(batches.filter(null_key))
