"""Seeded k-means (Lloyd's rounds) over a large point table.

Centres are few (one per seed) and travel to the tasks as data, so every round
runs the same compiled plan. Each task assigns its points in numpy; one
aggregation per round returns per-centre sums and counts (partial aggregation
first, so each task sends at most one row per centre). Only the k centre rows
reach the Spark driver, never the points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Point-centre distances held at once by a task.
_DISTANCES = 1 << 20


def _assign(centres: list[tuple]):
    """Adds ``slot``: which centre has the smallest squared degree difference, the first one on ties."""
    lat, lon = np.array([c[1] for c in centres]), np.array([c[2] for c in centres])
    step = max(1, _DISTANCES // len(centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                y, x = (rows.column(i).to_numpy(zero_copy_only=False)[:, None] for i in (0, 1))
                slot = ((y - lat) ** 2 + (x - lon) ** 2).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(slot)], ["_lat", "_lon", "slot"])

    return run


def seeded_kmeans(spark: SparkSession, points: DataFrame, seeds: DataFrame, id_col: str = "id",
                  lat: str = "lat", lon: str = "lon", seed_lat: str = "lat", seed_lon: str = "lon",
                  max_rounds: int = 20) -> DataFrame:
    """Lloyd's k-means from fixed seeds: ``(id, center_lat, center_lon, points)``.

    Each round assigns every point to the nearest centre (squared difference
    in degrees, ties to the smaller id), then moves each centre to the mean of
    its points; a centre without points stays. Stops when no assignment
    changes from the round before, or after ``max_rounds`` rounds. ``points``
    counts the assignments of the last round.

    Coordinates are summed as exact decimals, so a centre's mean depends only
    on its set of points, not on the order Spark adds them in. Then "no point
    changed centre" is the same as "no centre moved", which is tested on the
    k centres at the Spark driver without a second pass over the points.
    """
    id_type = seeds.schema[id_col].dataType
    centres = sorted((r[0], float(r[1]), float(r[2])) for r in seeds.select(id_col, seed_lat, seed_lon).collect())
    counts: dict = {c[0]: 0 for c in centres}
    # The rounds rescan the same narrow points; keep them spread over all
    # cores and cached (a lost block is recomputed from the source scan).
    pts = points.select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).persist()
    exact = T.DecimalType(38, 12)
    for _ in range(max_rounds):
        if not centres:
            break
        rows = (pts.mapInArrow(_assign(centres), "_lat double, _lon double, slot long")
                .groupBy("slot")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("_lat").cast(exact)).alias("s_lat"),
                     F.sum(F.col("_lon").cast(exact)).alias("s_lon"))
                .collect())
        moved = list(centres)
        counts = dict.fromkeys(counts, 0)
        for r in rows:
            c_id = centres[r["slot"]][0]
            moved[r["slot"]] = (c_id, float(r["s_lat"] / r["n"]), float(r["s_lon"] / r["n"]))
            counts[c_id] = r["n"]
        settled = moved == centres
        centres = moved
        if settled:
            break
    pts.unpersist()
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("center_lat", T.DoubleType()),
                           T.StructField("center_lon", T.DoubleType()), T.StructField("points", T.LongType())])
    return spark.createDataFrame([(c_id, float(c_lat), float(c_lon), int(counts[c_id]))
                                  for c_id, c_lat, c_lon in centres], schema)
