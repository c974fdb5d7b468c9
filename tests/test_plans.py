"""Physical plan shape: no Python evaluation, broadcast lookups, top-k
without a global sort, and one scan of the sales for queries over the fact."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from decanter.plans import queries as Q


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", [
    "rolling_weekly_spend", "vendor_share_by_county", "top_items_per_county", "county_spend_per_store",
    "year_over_year_county_spend", "holiday_effect",
])
def test_weather_is_read_only_where_it_is_used(spark, root, name):
    assert "county_weather" not in plan(getattr(Q, name)(spark, root)), name


def test_weather_lookup_is_broadcast(spark, root):
    text = plan(Q.fact_sales(spark, root))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_k_avoids_global_sort(spark, root):
    for name in ("top_items_by_bottles", "top_counties_by_spend", "top_stores_by_spend", "preview_rows"):
        assert "TakeOrderedAndProject" in plan(getattr(Q, name)(spark, root)), name


def test_filters_reach_the_scan(spark, root):
    # The invoice number passes through cleaning untouched, so its filter
    # reaches the Parquet scan; filters on typed columns cannot, since text
    # that fails its type is NULL too.
    text = plan(Q.dedup_sales_lines(spark, root))
    assert "PushedFilters: [IsNotNull(invoice_number)]" in text
    pruned = plan(Q.late_lines_report(spark, root))
    read_schema = next(line for line in pruned.splitlines() if line.startswith("ReadSchema"))
    assert "store_name" not in read_schema and "sales_date" in read_schema
