"""Row selection that keeps expensive derived columns computed once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: Sequence) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as a generator instead of a filter: a filter on a column derived by
    an expensive expression (a JSON parse, say) is pushed below the projection
    that computes it, with the expression inlined into the filter, so the work
    would run twice per row.  A generator's output cannot be pushed through.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(F.array())))


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than cores.

    For CPU-heavy per-row work (parsing JSON bodies or messages) over inputs
    stored in few large splits, such as one big row group or one topic
    partition, a cheap shuffle of the raw rows lets every core take part.
    Inputs that already arrive in enough partitions are left alone.
    """
    try:
        target = parallelism or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's own splits.
        return df
    return df if current >= target else df.repartition(target)


def first_present_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """The first of ``candidates`` that ``df`` has, or None (a schema lookup, no job)."""
    present = set(df.columns)
    return next((c for c in candidates if c in present), None)


def select_first_present(df: DataFrame, wanted: dict[str, Sequence[str]]) -> DataFrame:
    """Bind each output name to the first candidate column present; NULL when none is."""
    cols = []
    for name, candidates in wanted.items():
        found = first_present_column(df, candidates)
        cols.append((F.col(found) if found else F.lit(None)).alias(name))
    return df.select(*cols)
