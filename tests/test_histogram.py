"""Equal-width histograms agree with numpy.histogram, edge values included."""

from __future__ import annotations

import numpy as np
import pytest

from reviewhouse.functions.histogram import equal_width_histogram

CASES = {
    "ratios": [i / 10 for i in range(11)] + [0.3, 0.6, 0.7, 1 / 3, 2 / 3],
    "counts": [3, 3, 4, 5, 9, 17, 30, 31, 92, 3, 3],
    "single": [4.0],
    "same": [2.5, 2.5, 2.5],
    "negative": [-3.5, -1.0, 0.0, 2.25, 7.75, -3.5],
    "random": list(np.random.default_rng(7).normal(size=500)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("bins", [20, 30])
def test_matches_numpy(spark, name, bins):
    values = CASES[name]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    rows = equal_width_histogram(df, "x", bins).collect()
    counts, edges = np.histogram(np.array(values, dtype=float), bins=bins)
    assert [r.bin for r in rows] == list(range(bins))
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r.bin_lo for r in rows] == edges[:-1].tolist()
    assert [r.bin_hi for r in rows] == edges[1:].tolist()
    assert sum(r["count"] for r in rows) == len(values)
