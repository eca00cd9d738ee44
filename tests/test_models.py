"""Exact checks of the least-squares fit and the late-row rule against brute force."""

import numpy as np
import pandas as pd
import pytest

from meteospark.operators import models as md
from meteospark.sources.tables import read_table


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4))
    y = 3 + x @ np.array([1.5, -2.0, 0.5, 0.0]) + rng.normal(scale=0.1, size=200)
    pdf = pd.DataFrame(x, columns=["a", "b", "c", "d"]).assign(y=y, intercept=1.0)
    terms = ["intercept", "a", "b", "c", "d"]
    got = {r["term"]: r["coefficient"]
           for r in md.least_squares(spark, spark.createDataFrame(pdf), terms).collect()}
    want = np.linalg.lstsq(pdf[terms].to_numpy(), y, rcond=None)[0]
    for t, w in zip(terms, want):
        assert got[t] == pytest.approx(w, rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_rows_match_brute_force(spark, data_root, folder):
    hourly = read_table(spark, f"{data_root}/{folder}", "hourly_readings")
    got = sorted((r["request_id"], r["time"], r["lag_seconds"])
                 for r in md.late_rows(hourly).collect())
    pdf = hourly.select("request_id", "station_id", "time", "landed_at").toPandas()
    want = []
    for _, g in pdf.groupby("station_id"):
        for r in g.itertuples():
            earlier = g[g["landed_at"] < r.landed_at]
            if len(earlier):
                m = earlier["time"].max()
                if r.time < m - 172800:
                    want.append((r.request_id, r.time, m - r.time))
    assert got == sorted(want)
