"""Camera averages adjusted for who used the camera: least squares over user and camera numbers.

Every upload is explained as its user's number plus its camera's number. The best user number follows
from the camera numbers, so only the equations of the cameras are left: one matrix of at most 256 x 256,
summed over users in the tasks. A camera is only comparable with cameras that some user links it to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailboard.operators.lineage import checkpointed

#: Camera ids are 0 to 255.
CAMERAS = 256


def _equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the users of a task add to the matrix (columns ``i, j``) and to the right side (``j`` = -1)."""
    left, right = np.zeros((CAMERAS, CAMERAS)), np.zeros(CAMERAS)
    for batch in batches:
        user = np.repeat(np.arange(len(batch)), batch["cameras"].map(len))
        camera, uploads, pics = (np.concatenate(batch[c].to_numpy()) for c in ("cameras", "uploads", "pics"))
        counts = np.zeros((len(batch), CAMERAS))
        counts[user, camera] = uploads
        total = counts.sum(axis=1)
        mean = np.bincount(user, pics) / total
        left += np.diag(counts.sum(axis=0)) - counts.T @ (counts / total[:, None])
        right += np.bincount(camera, pics, CAMERAS) - counts.T @ mean
    i, j = np.nonzero(left)
    yield pd.DataFrame({"i": i, "j": j, "value": left[i, j]})
    yield pd.DataFrame({"i": np.arange(CAMERAS), "j": -1, "value": right})


def _groups(linked: np.ndarray) -> list[np.ndarray]:
    """Members of each connected group of a small symmetric matrix of links."""
    open_nodes, groups = set(range(len(linked))), []
    while open_nodes:
        group, edge = set(), {min(open_nodes)}
        while edge:
            group |= edge
            edge = set(np.flatnonzero(linked[sorted(edge)].any(axis=0)).tolist()) - group
        open_nodes -= group
        groups.append(np.array(sorted(group)))
    return groups


def camera_avg_adjusted(rows: DataFrame) -> DataFrame:
    """Per camera: comparable group (its least camera), uploads, raw and adjusted average.

    ``rows`` holds user_id, camera_id and nb_pics. In each group both averages have the same mean over
    all uploads. A user adds one row of at most 256 cameras, however many uploads they have.
    """
    spark = rows.sparkSession
    used = checkpointed(rows.groupBy("user_id", "camera_id").agg(F.count("*").alias("n"), F.sum("nb_pics").alias("s")))
    entries = F.collect_list(F.struct(F.col("camera_id").cast("int").alias("c"), "n", "s")).alias("e")
    users = used.groupBy("user_id").agg(entries).select(
        F.col("e.c").alias("cameras"), F.col("e.n").alias("uploads"), F.col("e.s").alias("pics")
    )
    sums = users.mapInPandas(_equations, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    equations = sums.toPandas()  # at most 256 x 257 rows
    totals = used.groupBy("camera_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).toPandas().sort_values("camera_id")
    table = np.zeros((CAMERAS, CAMERAS + 1))
    table[equations["i"], equations["j"]] = equations["value"]  # the right side, -1, is the last column
    cameras, n, s = (totals[c].to_numpy(dtype=kind) for c, kind in (("camera_id", int), ("n", float), ("s", float)))
    left, right = table[np.ix_(cameras, cameras)], table[cameras, -1]
    result = []
    for own in _groups(left != 0):
        # Numbers are fixed up to a shift; adding a constant to the matrix picks those that sum to 0.
        numbers = np.linalg.solve(left[np.ix_(own, own)] + n[own].max() / len(own), right[own])
        shift = (s[own].sum() - n[own] @ numbers) / n[own].sum()
        for k, number in zip(own, numbers, strict=True):
            result.append((int(cameras[k]), int(cameras[own[0]]), int(n[k]), float(s[k] / n[k]), float(number + shift)))
    return spark.createDataFrame(result, "camera_id smallint, group_id smallint, uploads long, raw_avg double, adjusted_avg double")
