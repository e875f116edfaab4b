"""What goes with good sleep: a regression within people, and work streaks with their rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREDICTORS = ("temp_f", "humidity", "commit_count", "steps")
# Predictors count as dependent when their scaled products are this close to singular.
DEPENDENT = 1e-10


def within_subject_regression(daily: DataFrame, target: str = "sleep_score",
                              predictors: Sequence[str] = PREDICTORS) -> DataFrame:
    """Least squares of ``target`` on all ``predictors`` together, within each subject.

    Every column is taken as its distance from the subject's own mean, so differences
    between people play no part.  The sums of products come from one aggregation by
    subject, whose partial results are merged before the shuffle; only their total, one
    row, is solved.
    """
    names = [target, *predictors]
    values = [F.col(name).cast("double") for name in names]
    usable = F.lit(True)
    for value in values:
        usable = usable & (F.abs(value) < float("inf"))
    rows = daily.where(usable).select("subject_id", *[v.alias(f"v{i}") for i, v in enumerate(values)])
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    products = rows.groupBy("subject_id").agg(
        F.count("*").alias("n"), *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i, j in pairs])
    totals = products.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.col("subject_id")).alias("subjects"),
        *[F.coalesce(F.sum(F.col("n") * F.col(f"c{i}_{j}")), F.lit(0.0)).alias(f"c{i}_{j}") for i, j in pairs])

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for total in frame.to_dict("records"):
                moments = np.zeros((len(names), len(names)))
                for i, j in pairs:
                    moments[i, j] = moments[j, i] = total[f"c{i}_{j}"]
                slopes, errors = _least_squares(moments, total["n"] - total["subjects"] - len(predictors))
                yield pd.DataFrame({
                    "predictor": predictors, "n": total["n"], "subjects": total["subjects"],
                    "coefficient": slopes, "std_error": errors,
                    "t_stat": [s / e if s is not None and e else None for s, e in zip(slopes, errors)]})

    return totals.mapInPandas(solve, "predictor string, n bigint, subjects bigint, coefficient double, "
                                     "std_error double, t_stat double")


def _least_squares(moments: np.ndarray, freedom: int) -> tuple[list, list]:
    """Slopes and standard errors from centred products, the target's first; None if undetermined."""
    unknown = [None] * (len(moments) - 1)
    scale = np.sqrt(np.diag(moments)[1:])
    if freedom < 1 or not (scale > 0).all():
        return unknown, unknown
    # Scaled like correlations, so that units don't decide what counts as dependent.
    scaled = moments[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < DEPENDENT:
        return unknown, unknown
    inverse = np.linalg.inv(scaled)
    slopes = inverse @ (moments[0, 1:] / scale)
    left = max(moments[0, 0] - slopes @ (moments[0, 1:] / scale), 0.0)
    errors = np.sqrt(left / freedom * np.diag(inverse)) / scale
    return (slopes / scale).tolist(), errors.tolist()


def work_recovery_cycles(counts: DataFrame, daily: DataFrame) -> DataFrame:
    """Each subject's streaks of days with commits, the rest after them, and sleep in both.

    Commits and sleep are brought to one row for each subject-day, so the windows see no
    more rows of a subject than the calendar has days.
    """
    days = (counts.where(F.col("day").isNotNull())
            .select("subject_id", "day", "commit_count", F.lit(None).cast("double").alias("score"))
            .unionByName(daily.select("subject_id", "day", F.lit(None).cast("bigint").alias("commit_count"),
                                      F.col("sleep_score").alias("score")))
            .groupBy("subject_id", "day").agg(F.sum("commit_count").alias("commits"), F.max("score").alias("score")))
    worked = F.col("commits").isNotNull()
    in_order = Window.partitionBy("subject_id").orderBy("day")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last_worked = F.last(F.when(worked, F.col("day")), ignorenulls=True).over(before)
    starts = worked & (last_worked.isNull() | (F.datediff("day", last_worked) > 1))
    streaks = (days.withColumn("starts", starts.cast("int"))
               .withColumn("streak", F.sum("starts").over(in_order))
               .where("streak > 0").groupBy("subject_id", "streak")
               .agg(F.min("day").alias("work_start"), F.max(F.when(worked, F.col("day"))).alias("work_end"),
                    F.count("commits").alias("work_days"), F.sum("commits").alias("commits"),
                    F.avg(F.when(worked, F.col("score"))).alias("work_sleep_score"),
                    F.avg(F.when(~worked, F.col("score"))).alias("rest_score")))
    following = F.lead("work_start").over(Window.partitionBy("subject_id").orderBy("streak"))
    return streaks.withColumn("following", following).select(
        "subject_id", "work_start", "work_end", "work_days", "commits",
        (F.datediff("following", "work_end") - 1).cast("bigint").alias("rest_days"), "work_sleep_score",
        F.when(F.col("following").isNotNull(), F.col("rest_score")).alias("rest_sleep_score"))
