import datetime as dt

import numpy as np

from stockpulse.operators.similarity import standardised, varying_series
from stockpulse.plans import dashboard as dash
from stockpulse.plans.sales import DAILY_SALES_CTE
from tests.oracle import duckdb_frame


def test_correlation_embedding_vectors_are_eigenvectors(spark, sf001):
    got = dash.correlation_embedding(spark, sf001).toPandas()
    daily = duckdb_frame(sf001, "WITH " + DAILY_SALES_CTE + """
        SELECT sku, date, SUM(quantity) AS q FROM daily GROUP BY 1, 2""")
    daily["date"] = daily["date"].dt.date
    days = (daily["date"].max() - daily["date"].min()).days + 1
    wide = daily.pivot_table(index="sku", columns="date", values="q", aggfunc="sum").fillna(0.0)
    wide = wide.reindex(columns=sorted(wide.columns))
    series = np.zeros((len(wide), days))
    lo = daily["date"].min()
    for j, d in enumerate(wide.columns):
        series[:, (d - lo).days] = wide[d].to_numpy()
    keep = series.std(axis=1) > 0
    skus = wide.index[keep]
    corr = np.corrcoef(series[keep])
    k = got["component"].nunique()
    assert k == min(20, len(skus))
    assert set(got["sku"]) == set(skus)
    order = {s: i for i, s in enumerate(skus)}
    for c in range(k):
        part = got[got.component == c]
        u = np.zeros(len(skus))
        u[[order[s] for s in part.sku]] = part["value"].to_numpy()
        lam = part["singular_value"].iloc[0] ** 2 / (days - 1)
        np.testing.assert_allclose(corr @ u, lam * u, atol=1e-6 * max(1.0, lam))
        assert abs(np.linalg.norm(u) - 1) < 1e-6
    top = np.sort(np.linalg.eigvalsh(corr))[::-1][:k]
    svals = got.groupby("component")["singular_value"].first().sort_index().to_numpy()
    np.testing.assert_allclose(svals ** 2 / (days - 1), top, rtol=1e-6)


def test_series_store_only_their_sale_days(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    rows = [("rare", day(3), 2), ("rare", day(3), 3), ("rare", day(999), 1), ("once", day(0), 4)] + [("flat", day(n), 7) for n in range(1000)]
    series, first, days = varying_series(spark.createDataFrame(rows, "sku string, date date, quantity long"))
    found = series.orderBy("sku").toPandas()
    assert list(found["sku"]) == ["once", "rare"] and days == 1000
    assert [len(x) for x in found["day"]] == [1, 2]
    (skus, z), = standardised(found, first, days)
    dense = np.zeros((2, 1000))
    dense[0, 0], dense[1, 3], dense[1, 999] = 4, 5, 1
    np.testing.assert_allclose(z, (dense - dense.mean(axis=1)[:, None]) / dense.std(axis=1, ddof=1)[:, None])
