"""One function per named query: ``fn(spark, root) -> DataFrame``.

``root`` is a folder holding the staged tables as ``<name>.parquet``:
``liquor_lines`` (raw sales text), ``liquor_batch`` (the next weekly
delivery), ``holiday_calendar`` and ``county_weather``. Jobs that write
(the star-schema build, the append, the partitioned sink and the streams)
put their output in a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return a frame read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import analytics as A
from decanter.operators import cleanse as C
from decanter.operators import forecast as FC
from decanter.operators import graph as G
from decanter.operators import market as MK
from decanter.operators import model as M
from decanter.operators import neighbourhoods as N
from decanter.operators import profiling as P
from decanter.operators import quality as Q
from decanter.operators import segments as SG
from decanter.plans import jobs as J
from decanter.plans import refresh as R
from decanter.schema import FACT_COLUMNS, STAR_KEYS
from decanter.session import checkpoint, work_path
from decanter.sources.tables import read_table
from decanter.sources.versions import VersionedTables
from decanter import streaming as S


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------

def raw_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "liquor_lines")


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return C.cleanse_sales(raw_sales(spark, root))


def clean_holidays(spark: SparkSession, root: str) -> DataFrame:
    return C.cleanse_holidays(read_table(spark, root, "holiday_calendar"))


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    return C.load_weather(read_table(spark, root, "county_weather"))


def fact(spark: SparkSession, root: str) -> DataFrame:
    return M.fact_sales(clean_sales(spark, root), clean_weather(spark, root))


def fact_without_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The fact's rows for questions that need no weather, which is then never read."""
    return clean_sales(spark, root).select([c for c in FACT_COLUMNS if c != "climate_temp"])


def staged_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The profiled tables: typed sales before cleaning, and the two lookups
    as stored."""
    return {
        "staged_sales": C.stage_sales(raw_sales(spark, root)),
        "holiday_calendar": read_table(spark, root, "holiday_calendar"),
        "county_weather": read_table(spark, root, "county_weather"),
    }


def _labelled_columns(spark: SparkSession, root: str) -> dict:
    t = staged_inputs(spark, root)
    return {
        "staged_sales": (t["staged_sales"], ["category_name", "county", "city"]),
        "holiday_calendar": (t["holiday_calendar"], ["Holiday"]),
        "county_weather": (t["county_weather"], ["state"]),
    }


def _star_members(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five dimensions and the fact's totals from one scan of the sales.

    The distinct members of every dimension come from a single grouping-sets
    aggregation, checkpointed once (it is small: one row per member), so the
    checks below read the sales once instead of once per table.
    """
    members = checkpoint(M.dimension_members(clean_sales(spark, root)))
    parts = M.split_dimension_members(members)
    parts["time"] = M.dim_time_from_dates(parts.pop("dates"), clean_holidays(spark, root))
    return parts


def _dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    sales = clean_sales(spark, root)
    return {
        "items": M.dim_items(sales),
        "vendors": M.dim_vendors(sales),
        "counties": M.dim_counties(sales),
        "stores": M.dim_stores(sales),
        "time": M.dim_time(sales, clean_holidays(spark, root)),
    }


# --------------------------------------------------------------------------
# Cleansing and modelling
# --------------------------------------------------------------------------

def cleanse_sales(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales(spark, root)


def cleanse_holidays(spark: SparkSession, root: str) -> DataFrame:
    return clean_holidays(spark, root)


def cleanse_weather(spark: SparkSession, root: str) -> DataFrame:
    return clean_weather(spark, root)


def validate_weather_schema(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_weather_schema(read_table(spark, root, "county_weather"))


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_column_names(read_table(spark, root, "county_weather"))


def dim_items(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_items(clean_sales(spark, root))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_vendors(clean_sales(spark, root))


def dim_counties(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_counties(clean_sales(spark, root))


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_stores(clean_sales(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_time(clean_sales(spark, root), clean_holidays(spark, root))


def dim_items_latest(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_items_latest(clean_sales(spark, root))


def dim_stores_latest(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_stores_latest(clean_sales(spark, root))


def dim_vendors_latest(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_vendors_latest(clean_sales(spark, root))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return fact(spark, root)


def filter_holidays(spark: SparkSession, root: str) -> DataFrame:
    return dim_time(spark, root).where(F.col("is_holiday"))


def sales_without_county(spark: SparkSession, root: str) -> DataFrame:
    return fact(spark, root).where(F.col("county_number").isNull())


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.preview(fact(spark, root), 5)


# --------------------------------------------------------------------------
# Business questions
# --------------------------------------------------------------------------

def top_items_by_bottles(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines map one-to-one to cleaned lines, so the fact-items join is
    computed from one aggregation of the cleaned sales."""
    return A.top_items_by_bottles_from_sales(clean_sales(spark, root))


def top_counties_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return A.top_counties_by_spend_from_sales(clean_sales(spark, root))


def top_stores_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return A.top_stores_by_spend(clean_sales(spark, root))


def top_vendors_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return A.top_vendors_by_spend(clean_sales(spark, root))


def top_items_per_county(spark: SparkSession, root: str) -> DataFrame:
    return A.top_items_per_county(fact_without_temperature(spark, root))


def monthly_county_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_county_sales(fact(spark, root))


def county_spend_per_store(spark: SparkSession, root: str) -> DataFrame:
    return A.county_spend_per_store(fact_without_temperature(spark, root))


def vendor_share_by_county(spark: SparkSession, root: str) -> DataFrame:
    return A.vendor_share_by_county(fact_without_temperature(spark, root))


def category_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return A.category_sales_by_year(clean_sales(spark, root))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    return A.category_margin(clean_sales(spark, root))


def bottle_size_mix(spark: SparkSession, root: str) -> DataFrame:
    return A.bottle_size_mix(clean_sales(spark, root))


def approx_distinct_items_per_county(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_items_per_county(fact_without_temperature(spark, root))


def new_items_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.new_items_by_month(clean_sales(spark, root))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return A.items_bought_together(clean_sales(spark, root))


def item_price_history(spark: SparkSession, root: str) -> DataFrame:
    return A.item_price_history(clean_sales(spark, root))


def rolling_weekly_spend(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_weekly_spend(fact_without_temperature(spark, root))


def year_over_year_county_spend(spark: SparkSession, root: str) -> DataFrame:
    return A.year_over_year_county_spend(fact_without_temperature(spark, root))


def daily_sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_sales_calendar(clean_sales(spark, root), clean_holidays(spark, root))


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.weekday_sales_profile(clean_sales(spark, root))


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    return A.holiday_effect(clean_sales(spark, root), clean_holidays(spark, root))


def holiday_sales_by_name(spark: SparkSession, root: str) -> DataFrame:
    return A.holiday_sales_by_name(clean_sales(spark, root), clean_holidays(spark, root))


def holiday_leadup_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.holiday_leadup_sales(clean_sales(spark, root), clean_holidays(spark, root))


def temperature_effect(spark: SparkSession, root: str) -> DataFrame:
    return A.temperature_effect(fact(spark, root))


def temperature_effect_by_county(spark: SparkSession, root: str) -> DataFrame:
    return A.temperature_effect_by_county(fact(spark, root))


def temperature_band_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.temperature_band_sales(fact(spark, root))


def weather_match_report(spark: SparkSession, root: str) -> DataFrame:
    return A.weather_match_report(clean_sales(spark, root), clean_weather(spark, root))


def unmatched_county_names(spark: SparkSession, root: str) -> DataFrame:
    return A.unmatched_county_names(clean_sales(spark, root), clean_weather(spark, root))


def item_description_components(spark: SparkSession, root: str) -> DataFrame:
    return G.description_components(clean_sales(spark, root))


def store_segments(spark: SparkSession, root: str) -> DataFrame:
    return SG.store_segments(clean_sales(spark, root))


def store_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    return N.store_neighbourhoods(clean_sales(spark, root))


def vendor_prospects(spark: SparkSession, root: str) -> DataFrame:
    return MK.vendor_prospects(clean_sales(spark, root))


def dropped_items(spark: SparkSession, root: str) -> DataFrame:
    return MK.dropped_items(clean_sales(spark, root))


def launch_uptake(spark: SparkSession, root: str) -> DataFrame:
    return MK.launch_uptake(clean_sales(spark, root))


def category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return MK.category_seasonality(clean_sales(spark, root))


def weekly_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.weekly_spend_forecast(fact(spark, root), clean_holidays(spark, root))


# --------------------------------------------------------------------------
# Quality
# --------------------------------------------------------------------------

def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    parts = _star_members(spark, root)
    counts = [
        parts[t].agg(F.count(F.lit(1)).alias("observed")).select(F.lit(t).alias("table_name"), "observed")
        for t in ["items", "vendors", "counties", "stores", "time"]
    ]
    counts.append(
        parts["totals"].select(F.lit("liquor_sales").alias("table_name"), F.col("rows").alias("observed"))
    )
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return Q.non_empty_report(union)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(fact_without_temperature(spark, root), "invoice_number", "liquor_sales")


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers pass through cleaning unchanged, so the fact's key is
    checked on the raw column alone (a one-column scan); dimension keys on the
    members of one grouping-sets pass."""
    parts = _star_members(spark, root)
    tables = {"liquor_sales": raw_sales(spark, root).select("invoice_number")}
    tables.update({t: parts[t] for t in ["items", "vendors", "counties", "stores", "time"]})
    return Q.check_unique_key({name: (df, STAR_KEYS[name]) for name, df in tables.items()})


def check_measures(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_measures(clean_sales(spark, root))


def validate_sales_fields(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_sales_fields(raw_sales(spark, root))


def quarantine_bad_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the bad lines, with reasons, to a quarantine table and the good
    lines, cleaned, to a table beside it; return the quarantine table."""
    base = work_path(spark, "quarantine")
    Q.quarantine_to_tables(raw_sales(spark, root), f"{base}/quarantine", f"{base}/clean_sales")
    return spark.read.parquet(f"{base}/quarantine")


def quarantined_clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales over the good lines only."""
    good, _ = Q.quarantine_sales(raw_sales(spark, root))
    return C.cleanse_sales(good)


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.file_quality_report(raw_sales(spark, root))


def late_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_lines_report(raw_sales(spark, root))


def dedup_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_delivery_per_invoice(raw_sales(spark, root))


def invoice_corrections(spark: SparkSession, root: str) -> DataFrame:
    return Q.invoice_corrections(raw_sales(spark, root))


# --------------------------------------------------------------------------
# Profiling
# --------------------------------------------------------------------------

def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_shape(staged_inputs(spark, root))


def profile_types(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_types(staged_inputs(spark, root))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_nulls(staged_inputs(spark, root))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_numeric(staged_inputs(spark, root), exact=True)


def profile_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_numeric(staged_inputs(spark, root), exact=False)


def profile_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_distinct_values(_labelled_columns(spark, root))


def find_label_variants(spark: SparkSession, root: str) -> DataFrame:
    cols = _labelled_columns(spark, root)
    return P.find_label_variants(
        {"staged_sales": (cols["staged_sales"][0], ["category_name", "county"]),
         "holiday_calendar": cols["holiday_calendar"]}
    )


# --------------------------------------------------------------------------
# Jobs that write
# --------------------------------------------------------------------------

def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "star")
    return J.build_star_schema(
        spark, raw_sales(spark, root), clean_holidays(spark, root), clean_weather(spark, root), out
    )


def append_weekly(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "star")
    holidays, weather = clean_holidays(spark, root), clean_weather(spark, root)
    J.build_star_schema(spark, raw_sales(spark, root), holidays, weather, out)
    return J.append_weekly(spark, out, read_table(spark, root, "liquor_batch"), holidays, weather)


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Daily county totals over all deliveries, brought up to date with the next one."""
    tables = VersionedTables(spark, work_path(spark, "dashboard"))
    before = R.refresh_dashboard(tables, raw_sales(spark, root))
    after = R.refresh_dashboard(tables, read_table(spark, root, "liquor_batch"))
    return R.dashboard_changes(tables, before, after)


def publish_versions(spark: SparkSession, root: str) -> DataFrame:
    """What the next delivery changes in the published star schema."""
    tables = VersionedTables(spark, work_path(spark, "published"))
    holidays, weather = clean_holidays(spark, root), clean_weather(spark, root)
    R.publish_delivery(tables, raw_sales(spark, root), holidays, weather)
    return R.publish_delivery(tables, read_table(spark, root, "liquor_batch"), holidays, weather)


def sink_partitioned(spark: SparkSession, root: str) -> DataFrame:
    return J.sink_partitioned(fact(spark, root), work_path(spark, "fact_by_month"))


def stream_ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream")
    q = S.ingest_sales_stream(
        spark, f"{root}/liquor_lines.parquet*", f"{base}/ingested", f"{base}/_ingest_checkpoint"
    )
    q.awaitTermination()
    return S.read_ingested(spark, f"{base}/ingested")


def stream_weekly_county_totals(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream")
    q = S.ingest_sales_stream(
        spark, f"{root}/liquor_lines.parquet*", f"{base}/ingested", f"{base}/_ingest_checkpoint"
    )
    q.awaitTermination()
    q = S.weekly_totals_stream(spark, f"{base}/ingested", f"{base}/weekly", f"{base}/_weekly_checkpoint")
    q.awaitTermination()
    return S.read_weekly_totals(spark, f"{base}/weekly")
