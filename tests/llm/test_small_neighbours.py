"""Neighbours in tables of any size, against all cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm.neighbours import nearest_neighbours


@pytest.mark.parametrize("n_rows, recall", [(0, 1.0), (1, 1.0), (2, 1.0), (7, 1.0), (40, 0.9), (5000, 0.9)])
def test_recall(spark, n_rows, recall):
    vectors = np.random.default_rng(3).standard_normal((n_rows, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<double>")
    step = 1 if n_rows < 100 else 50
    found = nearest_neighbours(table, F.col("vec_id") % step == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = wanted = 0
    for query in range(0, n_rows, step):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.argsort(-scores)[: min(5, n_rows - 1)]
        rows = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in rows] == list(range(1, len(best) + 1))
        hits += len(set(best) & {i for _, i in rows})
        wanted += len(best)
    assert hits >= recall * wanted
