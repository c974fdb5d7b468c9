"""Neighbouring stores equal those found by comparing all pairs, also for lone stores,
near the poles and across the date line."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from decanter.operators.neighbourhoods import store_neighbourhoods


def km(a, b) -> float:
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    places = [(42 + rng.random() / 5, -93 + rng.random() / 5) for _ in range(150)]
    places += [(42.1, -93.1)] * 3 + [(0.0, 179.99), (0.0, -179.99), (89.99, 10.0), (89.99, -170.0), (-45.0, 20.0), (-60.0, 21.0)]
    rows = [(float(i), str(lat), str(lon), Decimal(i)) for i, (lat, lon) in enumerate(places)]
    rows += [(None, "1", "1", Decimal(1)), (900.0, "91", "0", Decimal(1)), (901.0, None, "0", None), (902.0, "x", "NaN", None)]
    sales = spark.createDataFrame(rows, "store_number double, latitude string, longitude string, sales_usd decimal(10,2)")
    found = {int(r.store_number): r for r in store_neighbourhoods(sales.selectExpr("*", "date'2020-01-01' as sales_date")).collect()}
    assert sorted(found) == list(range(len(places)))
    for i, row in found.items():
        others = [(km(places[i], p), j) for j, p in enumerate(places) if j != i]
        near = [j for distance, j in others if distance <= 5]
        assert (row.nearby_stores, row.nearby_spend) == (len(near), sum(near))
        assert math.isclose(row.nearest_km, min(others)[0], rel_tol=1e-6, abs_tol=1e-6)


def test_a_single_store_has_no_nearest(spark):
    sales = spark.sql("select 1D store_number, '1' latitude, '1' longitude, 2.5BD sales_usd, date'2020-01-01' sales_date")
    assert [tuple(r) for r in store_neighbourhoods(sales).collect()] == [(1.0, Decimal("2.50"), 0, 0, None)]
    assert store_neighbourhoods(sales.limit(0)).count() == 0
