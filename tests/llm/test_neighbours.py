"""Vector search through learned partitions against brute force.  All vectors are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tagstream.llm import neighbours


def test_clustered_vectors_are_found_in_few_parts(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12)) * 3
    x = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 12)) * 0.4
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    router = neighbours.learnt_router(frame.where("vec_id % 2 = 0").select("embedding"))
    parts = router.route(x[::20])
    sizes = np.bincount(router.home(x), minlength=router.layers[3].size)
    assert router.layers[3].size == 32 and np.mean([sizes[p].sum() for p in parts]) < len(x) / 3
    assert (sizes > 0).sum() >= 24
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, sample=2000).collect()
    away = ((x[::20, None] - x[None]) ** 2).sum(axis=2)
    away[np.arange(200), np.arange(0, 4000, 20)] = np.inf
    nearest = {(20 * q, int(v)) for q, row in enumerate(np.argsort(away, axis=1)[:, :10]) for v in row}
    assert len(found) == 2000 and len(nearest & {(r.query_id, r.vec_id) for r in found}) >= 1800
