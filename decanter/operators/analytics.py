"""Retail analyses over the sales fact and dimensions.

Every query reduces the fact with a map-side partial aggregation first and
joins or ranks only the reduced rows: dimensions are joined to per-key totals
rather than to sales lines, and windows run over per-county or per-week sums.
That keeps shuffles proportional to the number of keys, not lines, and keeps a
hot store or county from skewing a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import week_start
from decanter.operators.model import LOOKUP_MAX_ROWS, attach_weather
from decanter.schema import ITEM_COLUMNS
from decanter.session import bounded_broadcast, checkpoint, stored

SPEND = "decimal(20,2)"
WIDE = "decimal(38,2)"


def _zero(decimal_type: str = SPEND) -> Column:
    return F.lit(0).cast(decimal_type)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when either is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    An equi-join on a constant key against the broadcast single row: the
    right side is one row by construction, so its size is bounded.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


# --------------------------------------------------------------------------
# Top-k questions
# --------------------------------------------------------------------------

def top_items_by_bottles(fact: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` item descriptions with the most bottles sold.

    Each fact row counts once per matching items row, so an item number with
    two descriptions counts under both. Bottles are summed per item number
    before the join, which gives the same totals with a join of per-item sums
    instead of sales lines.
    """
    per_item = fact.groupBy("item_number").agg(F.sum("bottles_sold").alias("_b"))
    joined = per_item.join(items.select("item_number", "description"), "item_number", "left")
    totals = joined.groupBy("description").agg(F.sum("_b").alias("total_bottles_sold"))
    return totals.orderBy(
        F.col("total_bottles_sold").desc_nulls_last(), F.col("description").asc_nulls_last()
    ).limit(k)


def top_counties_by_spend(fact: DataFrame, counties: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` county names with the largest sales dollars; a NULL or
    unmatched county number forms the NULL group."""
    per_number = fact.groupBy("county_number").agg(F.sum("sales_usd").alias("_s"))
    joined = per_number.join(counties.select("county_number", "county"), "county_number", "left")
    totals = joined.groupBy("county").agg(F.sum("_s").cast(SPEND).alias("total_spend"))
    return totals.orderBy(
        F.col("total_spend").desc_nulls_last(), F.col("county").asc_nulls_last()
    ).limit(k)


def _sum_per_member(
    sales: DataFrame, key: str, member: list[str], label: str, measure: str
) -> DataFrame:
    """``label`` and the measure summed as if every sales line were joined to
    every distinct ``member`` row of its ``key`` -- from one aggregation.

    The distinct member rows are the keys of a ``groupBy(member)``; each
    non-NULL key's total is repeated once per member row holding it, and
    NULL keys (which match no member row) form one NULL-label group.
    """
    per = sales.groupBy(*member).agg(F.sum(measure).alias("_m"))
    k = F.col(key)
    value = F.when(k.isNull(), F.col("_m")).otherwise(F.sum("_m").over(Window.partitionBy(key)))
    name = F.when(k.isNotNull(), F.col(label))
    return per.select(name.alias(label), value.alias("_v")).groupBy(label).agg(F.sum("_v").alias("_total"))


def top_items_by_bottles_from_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """``top_items_by_bottles`` computed from cleaned sales in one scan: the
    items dimension and the per-item bottles come from the same aggregation."""
    totals = _sum_per_member(sales, "item_number", ITEM_COLUMNS, "description", "bottles_sold")
    return totals.select("description", F.col("_total").alias("total_bottles_sold")).orderBy(
        F.col("total_bottles_sold").desc_nulls_last(), F.col("description").asc_nulls_last()
    ).limit(k)


def top_counties_by_spend_from_sales(sales: DataFrame, k: int = 5) -> DataFrame:
    """``top_counties_by_spend`` computed from cleaned sales in one scan."""
    totals = _sum_per_member(sales, "county_number", ["county_number", "county"], "county", "sales_usd")
    return totals.select("county", F.col("_total").cast(SPEND).alias("total_spend")).orderBy(
        F.col("total_spend").desc_nulls_last(), F.col("county").asc_nulls_last()
    ).limit(k)


def _latest_with_totals(pre: DataFrame, key: str, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Per ``key``: the first pre-aggregated row by ``order`` plus totals of
    ``sums`` (output name -> input column), in one window pass that shares
    its partitioning, so the input is computed once."""
    w = Window.partitionBy(key)
    return (
        pre.select(
            "*",
            *[F.sum(src).over(w).alias(out) for out, src in sums.items()],
            F.row_number().over(w.orderBy(*order)).alias("_rn"),
        )
        .where("_rn = 1")
    )


def top_stores_by_spend(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the largest spend, with the name and city of
    their latest sale (NULL dates oldest; ties to the smallest name, city)."""
    pre = (
        sales.where(F.col("store_number").isNotNull())
        .groupBy("store_number", "store_name", "city")
        .agg(
            F.max("sales_date").alias("_last"),
            F.sum("sales_usd").alias("_spend"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    order = [
        F.col("_last").desc_nulls_last(),
        F.col("store_name").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
    ]
    best = _latest_with_totals(pre, "store_number", order, {"lines": "_lines", "_total": "_spend"})
    return (
        best.select("store_number", "store_name", "city", "lines", F.col("_total").cast(SPEND).alias("spend"))
        .orderBy(F.col("spend").desc_nulls_last(), F.col("store_number").asc())
        .limit(k)
    )


def top_vendors_by_spend(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest spend and the name of their latest
    sale: the smallest non-NULL name on the latest date, NULL dates oldest."""
    pre = (
        sales.where(F.col("vendor_number").isNotNull())
        .groupBy("vendor_number", "vendor_name")
        .agg(F.max("sales_date").alias("_last"), F.sum("sales_usd").alias("_spend"))
    )
    order = [F.col("_last").desc_nulls_last(), F.col("vendor_name").asc_nulls_last()]
    best = _latest_with_totals(pre, "vendor_number", order, {"_total": "_spend"})
    return (
        best.select("vendor_number", "vendor_name", F.col("_total").cast(SPEND).alias("spend"))
        .orderBy(F.col("spend").desc_nulls_last(), F.col("vendor_number").asc())
        .limit(k)
    )


def top_items_per_county(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` items with the most bottles in every county (ties to the
    smaller item number; an all-NULL total ranks last)."""
    per = (
        fact.where(F.col("county_number").isNotNull() & F.col("item_number").isNotNull())
        .groupBy("county_number", "item_number")
        .agg(F.sum("bottles_sold").alias("bottles"))
    )
    w = Window.partitionBy("county_number").orderBy(
        F.col("bottles").desc_nulls_last(), F.col("item_number").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("county_number", "rank", "item_number", "bottles")
    )


# --------------------------------------------------------------------------
# County, vendor and category summaries
# --------------------------------------------------------------------------

def monthly_county_sales(fact: DataFrame) -> DataFrame:
    """Lines, bottles, litres, spend and mean temperature per county and month."""
    d = F.col("sales_date")
    return (
        fact.where(d.isNotNull())
        .groupBy("county_number", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("bottles_sold").alias("bottles"),
            F.sum("volume_sold_litres").alias("litres"),
            F.sum("sales_usd").alias("spend"),
            F.avg("climate_temp").alias("climate_temp"),
        )
    )


def county_spend_per_store(fact: DataFrame) -> DataFrame:
    """Distinct stores, lines and spend per county, and spend per store."""
    agg = fact.groupBy("county_number").agg(
        F.count_distinct("store_number").alias("stores"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_usd").alias("spend"),
    )
    return agg.withColumn("spend_per_store", _ratio(F.col("spend"), F.col("stores")))


def vendor_share_by_county(fact: DataFrame) -> DataFrame:
    """Each vendor's spend, share of the county's spend and rank within it."""
    per = (
        fact.where(
            F.col("county_number").isNotNull()
            & F.col("vendor_number").isNotNull()
            & F.col("sales_usd").isNotNull()
        )
        .groupBy("county_number", "vendor_number")
        .agg(F.sum("sales_usd").alias("spend"))
    )
    county = Window.partitionBy("county_number")
    return per.select(
        "county_number",
        "vendor_number",
        "spend",
        _ratio(F.col("spend"), F.sum("spend").over(county)).alias("share"),
        F.rank().over(county.orderBy(F.col("spend").desc())).alias("rank"),
    )


def category_sales_by_year(sales: DataFrame) -> DataFrame:
    """Lines, bottles, litres and spend per recoded category and year."""
    d = F.col("sales_date")
    return (
        sales.where(d.isNotNull())
        .groupBy("category_name", F.year(d).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("bottles_sold").alias("bottles"),
            F.sum("volume_sold_litres").alias("litres"),
            F.sum("sales_usd").alias("spend"),
        )
    )


def category_margin(sales: DataFrame) -> DataFrame:
    """Revenue, state cost (bottles x cost price) and margin per category."""
    rows = sales.where(
        F.col("bottles_sold").isNotNull()
        & F.col("item_cost_price").isNotNull()
        & F.col("sales_usd").isNotNull()
    )
    agg = rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bottles_sold").alias("bottles"),
        F.sum("sales_usd").alias("_revenue"),
        F.sum(F.col("bottles_sold") * F.col("item_cost_price")).alias("_cost"),
    )
    return agg.select(
        "category_name",
        "lines",
        "bottles",
        F.col("_revenue").cast(WIDE).alias("revenue"),
        F.col("_cost").cast(WIDE).alias("cost"),
        (F.col("_revenue") - F.col("_cost")).cast(WIDE).alias("margin"),
    )


def bottle_size_mix(sales: DataFrame) -> DataFrame:
    """Lines, bottles and litres per year and bottle size, and each size's
    share of the year's litres."""
    rows = sales.where(
        F.col("sales_date").isNotNull()
        & F.col("bottle_volume").isNotNull()
        & F.col("volume_sold_litres").isNotNull()
    )
    per = rows.groupBy(F.year("sales_date").alias("year"), "bottle_volume").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bottles_sold").alias("bottles"),
        F.sum("volume_sold_litres").alias("litres"),
    )
    year_total = F.sum("litres").over(Window.partitionBy("year"))
    return per.withColumn("share", _ratio(F.col("litres"), year_total))


def approx_distinct_items_per_county(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and an HyperLogLog++ estimate of distinct items per county.

    The sketch merges map-side, so a county of any size costs a few
    kilobytes of state; ``rsd`` is the relative standard deviation.
    """
    return fact.groupBy("county_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("item_number", rsd).alias("distinct_items"),
    )


def new_items_by_month(sales: DataFrame) -> DataFrame:
    """Number of item numbers first sold in each month."""
    first = (
        sales.where(F.col("item_number").isNotNull() & F.col("sales_date").isNotNull())
        .groupBy("item_number")
        .agg(F.min("sales_date").alias("_first"))
    )
    return first.groupBy(
        F.year("_first").alias("year"), F.month("_first").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_items"))


def items_bought_together(sales: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of items that at least one in ``one_in`` orders has together.

    An order is all lines whose invoice numbers agree but for the two digits of
    the line. ``lift`` compares how often a pair meets with chance, which is 1.
    No pair is more frequent than its rarer item, so rare items go before any
    pairs are formed and a long order yields pairs of frequent items only.
    """
    order = F.expr("left(invoice_number, greatest(length(invoice_number) - 2, 0))")
    lines = stored(
        sales.where("item_number is not null and invoice_number is not null")
        .select(order.alias("order"), "item_number").distinct(),
        "order-items",
    )
    total = lines.select("order").distinct().count()
    items = lines.groupBy("item_number").agg(F.count("*").alias("with_item")).where(F.col("with_item") * one_in >= total)
    frequent = lines.join(items, "item_number")
    first = frequent.select("order", F.col("item_number").alias("item_a"), F.col("with_item").alias("with_a"))
    second = frequent.select("order", F.col("item_number").alias("item_b"), F.col("with_item").alias("with_b"))
    return (
        first.join(second, "order").where("item_a < item_b")
        .groupBy("item_a", "item_b", "with_a", "with_b").agg(F.count("*").alias("orders"))
        .where(F.col("orders") * one_in >= total)
        .select(
            "item_a", "item_b", "orders",
            (F.col("orders").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
        )
    )


def item_price_history(sales: DataFrame) -> DataFrame:
    """Each retail price an item was sold at, with its first and last date."""
    return (
        sales.where(
            F.col("item_number").isNotNull()
            & F.col("item_retail_price").isNotNull()
            & F.col("sales_date").isNotNull()
        )
        .groupBy("item_number", "item_retail_price")
        .agg(
            F.min("sales_date").alias("first_date"),
            F.max("sales_date").alias("last_date"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


# --------------------------------------------------------------------------
# Time series per county
# --------------------------------------------------------------------------

def weekly_county_spend(fact: DataFrame) -> DataFrame:
    """Spend per county and week (Monday start), dense from each county's first
    to last week; weeks without rows have spend 0.

    Gaps are filled without a join: each week with sales is expanded up to the
    week before the county's next week with sales, inside one window
    partitioned by county over the weekly sums.
    """
    rows = fact.where(F.col("county_number").isNotNull() & F.col("sales_date").isNotNull())
    weekly = rows.groupBy("county_number", week_start("sales_date").alias("_week")).agg(
        F.sum("sales_usd").alias("_spend")
    )
    nxt = F.lead("_week").over(Window.partitionBy("county_number").orderBy("_week"))
    filled = weekly.withColumn("_next", nxt).select(
        "county_number",
        "_week",
        "_spend",
        F.explode(
            F.sequence(
                F.col("_week"),
                F.coalesce(F.date_sub(F.col("_next"), 7), F.col("_week")),
                F.expr("INTERVAL 7 DAYS"),
            )
        ).alias("week_start"),
    )
    spend = F.when(F.col("week_start") == F.col("_week"), F.col("_spend"))
    return filled.select(
        "county_number",
        "week_start",
        F.coalesce(spend, _zero()).alias("spend"),
    )


def rolling_weekly_spend(fact: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly spend per county with the total of this and the previous
    ``weeks - 1`` weeks; weeks before a county's first count as 0."""
    dense = weekly_county_spend(fact)
    w = Window.partitionBy("county_number").orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    return dense.withColumn("rolling_4wk_spend", F.sum("spend").over(w).cast("decimal(22,2)"))


def year_over_year_county_spend(fact: DataFrame) -> DataFrame:
    """Each county's yearly spend, the year before, and the growth ratio.

    The previous year comes from ``lag`` in a per-county window over the
    yearly sums, kept only when it is the calendar year just before.
    """
    yearly = (
        fact.where(F.col("county_number").isNotNull() & F.col("sales_date").isNotNull())
        .groupBy("county_number", F.year("sales_date").alias("year"))
        .agg(F.sum("sales_usd").alias("spend"))
    )
    w = Window.partitionBy("county_number").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("spend").over(w))
    out = yearly.withColumn("prior_spend", prior)
    return out.select(
        "county_number",
        "year",
        "spend",
        "prior_spend",
        (_ratio(F.col("spend"), F.col("prior_spend")) - 1).alias("growth"),
    )


# --------------------------------------------------------------------------
# Calendar, holidays and weekdays
# --------------------------------------------------------------------------

# Days before a holiday in which stores may stock up for it.
LEADUP_DAYS = 14


def daily_totals(fact: DataFrame) -> DataFrame:
    """Lines, bottles and spend per non-NULL sales date."""
    return (
        fact.where(F.col("sales_date").isNotNull())
        .groupBy("sales_date")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("bottles_sold").alias("_bottles"),
            F.sum("sales_usd").alias("_spend"),
        )
    )


def dense_calendar(fact: DataFrame) -> DataFrame:
    """Every date from the first to the last sales date with its lines,
    bottles and spend, 0 on days without sales or with only NULLs.

    The daily totals (one row per day, so bounded by the calendar) are
    checkpointed once; the date range and the join both read that copy
    instead of aggregating the sales twice.
    """
    daily = checkpoint(daily_totals(fact))
    days = daily.agg(F.min("sales_date").alias("_lo"), F.max("sales_date").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("sales_date")
    )
    return days.join(daily, "sales_date", "left").select(
        "sales_date",
        F.coalesce(F.col("_lines"), F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce(F.col("_bottles"), F.lit(0).cast("bigint")).alias("bottles"),
        F.coalesce(F.col("_spend"), _zero()).alias("spend"),
    )


def holiday_name_lists(holidays: DataFrame) -> DataFrame:
    """Per holiday date, its distinct names sorted in binary order."""
    return (
        holidays.where(F.col("date").isNotNull())
        .groupBy(F.col("date").alias("sales_date"))
        .agg(F.array_sort(F.collect_set("holiday_name")).alias("holiday_names"))
    )


def daily_sales_calendar(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Dense daily calendar with weekday, holiday flag and holiday names."""
    names = bounded_broadcast(holiday_name_lists(holidays), LOOKUP_MAX_ROWS)
    cal = dense_calendar(fact).join(names, "sales_date", "left")
    listed = F.coalesce(F.col("holiday_names"), F.array().cast("array<string>"))
    return cal.select(
        "sales_date",
        "lines",
        "bottles",
        "spend",
        F.dayofweek("sales_date").alias("weekday"),
        (F.size(listed) > 0).alias("is_holiday"),
        listed.alias("holiday_names"),
    )


def weekday_sales_profile(fact: DataFrame) -> DataFrame:
    """Days, days with sales, spend and mean daily spend per weekday."""
    cal = dense_calendar(fact)
    agg = cal.groupBy(F.dayofweek("sales_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("lines") > 0).alias("days_with_sales"),
        F.sum("spend").cast(SPEND).alias("spend"),
    )
    return agg.withColumn("mean_daily_spend", _ratio(F.col("spend"), F.col("days")))


def _holiday_calendar(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Dense calendar with ``spend`` and ``is_holiday`` (listed under any name)."""
    dates = holidays.where(F.col("date").isNotNull()).select(
        F.col("date").alias("sales_date")
    ).distinct().withColumn("_h", F.lit(True))
    dates = bounded_broadcast(dates, LOOKUP_MAX_ROWS)
    return dense_calendar(fact).join(dates, "sales_date", "left").select(
        "sales_date", "spend", F.col("_h").isNotNull().alias("is_holiday")
    )


def holiday_effect(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Days, total and mean daily spend on holidays against other days.

    Both sides are always reported; a side without days has 0 days, total 0
    and a NULL mean.
    """
    cal = _holiday_calendar(fact, holidays)
    agg = cal.groupBy("is_holiday").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("spend").alias("_total")
    )
    sides = fact.sparkSession.range(2).select((F.col("id") == 0).alias("is_holiday"))
    out = sides.join(agg, "is_holiday", "left")
    days = F.coalesce(F.col("_days"), F.lit(0).cast("bigint"))
    total = F.coalesce(F.col("_total"), F.lit(0)).cast(SPEND)
    return out.select(
        "is_holiday",
        days.alias("days"),
        total.alias("total_spend"),
        _ratio(total, days).alias("mean_daily_spend"),
    )


def holiday_sales_by_name(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Spend per named holiday against the mean non-holiday day (``lift``)."""
    cal = _holiday_calendar(fact, holidays)
    baseline = cal.where(~F.col("is_holiday")).agg(
        _ratio(F.sum("spend"), F.count(F.lit(1))).alias("_base")
    )
    named = (
        holidays.where(F.col("date").isNotNull())
        .select(F.col("date").alias("sales_date"), "holiday_name")
        .distinct()
    )
    per = named.join(cal.select("sales_date", "spend"), "sales_date").groupBy("holiday_name").agg(
        F.count(F.lit(1)).alias("days"), F.sum("spend").cast(SPEND).alias("spend")
    )
    per = per.withColumn("mean_daily_spend", _ratio(F.col("spend"), F.col("days")))
    return attach_one_row(per, baseline).select(
        "holiday_name",
        "days",
        "spend",
        "mean_daily_spend",
        F.when(F.col("_base") != 0, F.col("mean_daily_spend") / F.col("_base")).alias("lift"),
    )


def holiday_leadup_sales(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Spend on each of the ``LEADUP_DAYS`` days before a holiday, and on the
    holiday itself, against normal days of the same weekdays.

    Normal days have no holiday that soon. ``expected_spend`` is NULL if one
    of the weekdays has no normal day.
    """
    before = (
        holidays.where(F.col("date").isNotNull())
        .select(F.explode(F.sequence(F.lit(0), F.lit(LEADUP_DAYS))).alias("days_before"), "date")
        .groupBy(F.date_sub("date", F.col("days_before")).alias("sales_date"))
        .agg(F.min("days_before").alias("days_before"))
    )
    cal = checkpoint(
        dense_calendar(fact).join(before, "sales_date", "left")
        .select("days_before", "spend", F.dayofweek("sales_date").alias("weekday"))
    )
    normal = cal.where(F.col("days_before").isNull()).groupBy("weekday").agg(
        _ratio(F.sum("spend"), F.count(F.lit(1))).alias("_normal")
    )
    out = cal.where(F.col("days_before").isNotNull()).join(normal, "weekday", "left").groupBy("days_before").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("spend").cast(SPEND).alias("spend"),
        F.when(F.count("_normal") == F.count(F.lit(1)), F.sum("_normal")).alias("expected_spend"),
    )
    return out.withColumn(
        "lift", F.when(F.col("expected_spend") != 0, F.col("spend").cast("double") / F.col("expected_spend"))
    )


# --------------------------------------------------------------------------
# Temperature
# --------------------------------------------------------------------------

def county_months(fact: DataFrame) -> DataFrame:
    """County-months with a temperature: summed spend and mean temperature.

    Where all lines of a month agree, their temperature is taken as it is,
    since an average could differ from it by rounding."""
    rows = fact.where(
        F.col("climate_temp").isNotNull()
        & F.col("sales_usd").isNotNull()
        & F.col("sales_date").isNotNull()
    )
    return rows.groupBy(
        "county_number",
        F.year("sales_date").alias("year"),
        F.month("sales_date").alias("month"),
    ).agg(
        F.sum("sales_usd").alias("spend"),
        F.when(F.min("climate_temp") == F.max("climate_temp"), F.min("climate_temp"))
        .otherwise(F.avg("climate_temp")).alias("temp"),
    )


def _regression(y: Column, x: Column) -> list[Column]:
    """Count, Pearson correlation and least-squares slope of ``y`` on ``x``;
    NULL where undefined (fewer than two points or a constant series)."""
    n = F.count(F.lit(1))
    cov = F.covar_samp(y, x)
    vx = F.var_samp(x)
    vy = F.var_samp(y)
    x_varies, y_varies = F.min(x) < F.max(x), F.min(y) < F.max(y)
    return [
        n.alias("county_months"),
        F.when(x_varies & y_varies, cov / F.sqrt(vx * vy)).alias("correlation"),
        F.when(x_varies, cov / vx).alias("slope"),
    ]


def temperature_effect(fact: DataFrame) -> DataFrame:
    """Correlation and slope of county-month spend against temperature."""
    cm = county_months(fact)
    return cm.agg(*_regression(F.col("spend").cast("double"), F.col("temp")))


def temperature_effect_by_county(fact: DataFrame) -> DataFrame:
    """Per county: correlation and slope of monthly spend on temperature."""
    cm = county_months(fact).where(F.col("county_number").isNotNull())
    return cm.groupBy("county_number").agg(
        *_regression(F.col("spend").cast("double"), F.col("temp"))
    )


def temperature_band_sales(fact: DataFrame, width: int = 10) -> DataFrame:
    """Lines, county-months and spend per band of ``width`` degrees."""
    rows = fact.where(F.col("climate_temp").isNotNull())
    band = (F.floor(F.col("climate_temp") / width) * width).cast("double")
    per_cm = rows.groupBy(
        band.alias("band_low"),
        "county_number",
        F.year("sales_date").alias("_y"),
        F.month("sales_date").alias("_m"),
    ).agg(F.count(F.lit(1)).alias("_lines"), F.sum("sales_usd").alias("_spend"))
    agg = per_cm.groupBy("band_low").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("county_months"),
        F.sum("_spend").cast(SPEND).alias("spend"),
    )
    return agg.withColumn("spend_per_county_month", _ratio(F.col("spend"), F.col("county_months")))


# --------------------------------------------------------------------------
# Weather matching diagnostics
# --------------------------------------------------------------------------

def weather_match_report(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Count fact lines by why they have, or lack, a temperature."""
    months = weather.select(
        F.col("year").alias("_my"), F.col("month").alias("_mm")
    ).distinct().withColumn("_month_known", F.lit(True))
    months = bounded_broadcast(months, LOOKUP_MAX_ROWS)
    s = attach_weather(sales.select("sales_date", "county"), weather)
    s = s.join(
        months,
        (F.year(s["sales_date"]) == months["_my"]) & (F.month(s["sales_date"]) == months["_mm"]),
        "left",
    )
    reason = (
        F.when(F.col("sales_date").isNull(), "no_date")
        .when(F.col("county").isNull(), "no_county")
        .when(F.col("_month_known").isNull(), "no_weather_month")
        .when(F.col("climate_temp").isNull(), "county_not_found")
        .otherwise("matched")
    )
    return s.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def unmatched_county_names(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Cleaned sales county names that no weather county spells the same."""
    names = sales.where(F.col("county").isNotNull()).groupBy("county").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = bounded_broadcast(weather.select("county").distinct(), LOOKUP_MAX_ROWS)
    return names.join(known, "county", "left_anti")
