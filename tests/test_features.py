"""Statistics and scaling of vectors that are thousands of numbers long."""

from __future__ import annotations

import numpy as np

from conftest import points
from vecclass.operators import features as FT


def test_long_vectors_have_statistics_and_can_be_scaled(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 5000))
    x[:, 7] = 3.0
    df = points(spark, [("ab"[i % 2], v) for i, v in enumerate(x)])
    got = FT.feature_stats(df, 5000).orderBy("pos").toPandas()
    assert got["pos"].tolist() == list(range(5000))
    for name, want in (("min", x.min(axis=0)), ("max", x.max(axis=0)), ("mean", x.mean(axis=0))):
        np.testing.assert_allclose(got[name], want, rtol=1e-9, atol=1e-12)
    assert FT.feature_stats_by(df, ["label"], 5000).count() == 10_000
    scaled = np.array([r.features for r in FT.mean_range_normalize(df, 5000, fill=0.0).orderBy("id").collect()])
    span = np.ptp(x, axis=0)
    want = np.divide(x - x.mean(axis=0), span, out=np.zeros_like(x), where=span > 0)
    np.testing.assert_allclose(scaled, want, rtol=1e-9, atol=1e-12)
