"""Questions of a vendor about its market: whom to approach, what was lost, how launches
fare and when a category sells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions import recode
from decanter.operators.model import LOOKUP_MAX_ROWS
from decanter.schema import CATEGORY_SPELLINGS
from decanter.session import bounded_broadcast, checkpoint, stored


def category_label(name: str = "category_name") -> Column:
    """A category whatever the case, outer spaces and older spelling of its name."""
    return recode(F.lower(F.trim(name)), {old.lower(): new.lower() for old, new in CATEGORY_SPELLINGS.items()})


def vendor_prospects(sales: DataFrame) -> DataFrame:
    """Stores that buy a vendor's categories, but nothing from the vendor.

    ``category_spend`` is the store's spend in these categories and ``expected_spend``
    the part that would go to the vendor at its share of each category. Only lines with
    an amount above 0 count.

    Sales are summed per category, store and vendor first. The vendors' shares are one row
    per vendor and category, so they are broadcast (if within the bound) and a category
    that all stores buy does not meet in one task.
    """
    spend = stored(
        sales.where("vendor_number is not null and store_number is not null and sales_usd > 0")
        .groupBy("vendor_number", "store_number", category_label().alias("category")).agg(F.sum("sales_usd").alias("spend")),
        "category-spend",
    )
    by_vendor = spend.groupBy("vendor_number", "category").agg(F.sum("spend").alias("vendor_spend"))
    by_category = by_vendor.groupBy(F.col("category").alias("sold")).agg(F.sum("vendor_spend").alias("all_spend"))
    shares = by_vendor.join(by_category, F.col("category").eqNullSafe(F.col("sold"))).select(
        "vendor_number", "sold",
        (F.col("vendor_spend").cast("double") / F.col("all_spend").cast("double")).alias("share"),
    )
    by_store = spend.groupBy("store_number", "category").agg(F.sum("spend").alias("spend"))
    return (
        by_store.join(bounded_broadcast(shares, LOOKUP_MAX_ROWS), F.col("category").eqNullSafe(F.col("sold")))
        .groupBy("vendor_number", "store_number").agg(
            F.sum("spend").cast("decimal(20,2)").alias("category_spend"),
            F.sum(F.col("spend").cast("double") * F.col("share")).alias("expected_spend"),
        )
        .join(spend.select("vendor_number", "store_number").distinct(), ["vendor_number", "store_number"], "left_anti")
    )


def _orders(sales: DataFrame) -> DataFrame:
    return sales.where(
        "store_number is not null and item_number is not null and sales_date is not null and bottles_sold > 0"
    )


def dropped_items(sales: DataFrame) -> DataFrame:
    """Items that a store used to reorder and has stopped buying.

    The item was ordered on three dates at least and has been silent for more than twice
    its longest gap, while the store went on to order other items and other stores went
    on to order this one. Since a pair has no order after its last, any later order of the
    store is for another item, and any later order of the item by another store.
    """
    in_time = Window.partitionBy("store_number", "item_number").orderBy("sales_date")
    pairs = stored(
        _orders(sales).groupBy("store_number", "item_number", "sales_date").agg(F.sum("bottles_sold").alias("bottles"))
        .withColumn("gap", F.datediff("sales_date", F.lag("sales_date").over(in_time)))
        .groupBy("store_number", "item_number").agg(
            F.count("*").alias("order_dates"), F.sum("bottles").alias("bottles"),
            F.max("sales_date").alias("last_order"), F.max("gap").alias("longest_gap"),
        ),
        "store-items",
    )
    stores = pairs.groupBy("store_number").agg(F.max("last_order").alias("store_last"))
    items = pairs.groupBy("item_number").agg(F.max("last_order").alias("item_last"))
    today = F.lit(pairs.agg(F.max("last_order")).first()[0])
    return (
        pairs.where("order_dates >= 3").withColumn("silent_days", F.datediff(today, "last_order"))
        .where("silent_days > 2 * longest_gap")
        .join(stores, "store_number").join(items, "item_number")
        .where("store_last > last_order and item_last > last_order")
        .select("store_number", "item_number", "order_dates", "bottles", "last_order", "longest_gap", "silent_days")
    )


def launch_uptake(sales: DataFrame) -> DataFrame:
    """How many stores order a new item in its first 4, 13 and 26 weeks, and reorder it.

    Items first sold in the first 91 days of the data may be older and are left out. A
    count is null while its weeks are not over.
    """
    dates = F.array_sort(F.collect_set("sales_date"))
    stores = stored(
        _orders(sales).groupBy("item_number", "store_number").agg(dates.alias("dates"))
        .select("item_number", F.get("dates", F.lit(0)).alias("first"), F.get("dates", F.lit(1)).alias("second"),
                F.element_at("dates", -1).alias("last")),
        "item-stores",
    )
    earliest, latest = stores.agg(F.min("first"), F.max("last")).first()
    launches = stores.groupBy("item_number").agg(F.min("first").alias("launch_date"))
    launches = launches.where(F.datediff("launch_date", F.lit(earliest)) >= 91)

    def within(date: str, days: int) -> Column:
        ordered = F.count_if(F.datediff(date, "launch_date") < days)
        return F.when(F.date_add("launch_date", days - 1) <= F.lit(latest), ordered)

    return stores.join(bounded_broadcast(launches, LOOKUP_MAX_ROWS), "item_number").groupBy("item_number", "launch_date").agg(
        within("first", 28).alias("stores_4w"), within("first", 91).alias("stores_13w"),
        within("first", 182).alias("stores_26w"), within("second", 182).alias("reordering_stores"),
    )


def category_seasonality(sales: DataFrame) -> DataFrame:
    """In which months of the year a category sells above or below its trend.

    The trend is the mean of the twelve months around a month, half of it from each end.
    ``seasonal_index`` relates the bottles of all Januaries (say) to their trends. Months
    without sales count as 0; those at the ends, without a whole trend, are left out.
    """
    monthly = checkpoint(
        sales.where("category_name is not null and sales_date is not null")
        .groupBy(category_label().alias("category"), F.trunc("sales_date", "month").alias("start"))
        .agg(F.coalesce(F.sum("bottles_sold"), F.lit(0)).alias("bottles"))
    )
    first, last = monthly.agg(F.min("start"), F.max("start")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    in_time = Window.partitionBy("category").orderBy("start")
    around = in_time.rowsBetween(-6, 6)
    trend = (F.sum("bottles").over(around) + F.sum("bottles").over(in_time.rowsBetween(-5, 5))) / 24
    rows = (
        monthly.select("category").distinct().withColumn("start", F.explode(months))
        .join(monthly, ["category", "start"], "left").fillna(0, ["bottles"])
        .select("category", "start", "bottles", trend.alias("trend"), F.count("*").over(around).alias("known"))
        .where("known = 13")
    )
    return rows.groupBy("category", F.month("start").alias("month")).agg(
        F.count("*").alias("years"),
        F.when(F.sum("trend") > 0, F.sum("bottles") / F.sum("trend")).alias("seasonal_index"),
    )
