"""Reference SQL (DuckDB dialect) for the named queries.

Each constant states, in plain SQL over the staged tables registered as views
(``liquor_lines``, ``liquor_batch``, ``holiday_calendar``, ``county_weather``),
what the query of the same name returns. The tests run both and compare the
results as multisets. Queries whose answer is approximate or model-based have
no entry.

Dialect notes: DuckDB has no ``initcap``, so proper case is spelled out over
space-separated words; its Sunday is weekday 0, so 1 is added; ``week`` is the
ISO week; integer sums are cast back to BIGINT.
"""

from __future__ import annotations

_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"


def _day_first_date(col: str) -> str:
    """Day-first text to DATE; two-digit years in 1950-2049; else NULL."""
    def part(i: int) -> str:
        return f"TRY_CAST(regexp_extract({col}, '{_DATE_PATTERN}', {i}) AS INTEGER)"

    year = (
        f"CASE WHEN length(regexp_extract({col}, '{_DATE_PATTERN}', 3)) = 2 "
        f"THEN CASE WHEN {part(3)} + 1900 < 1950 THEN {part(3)} + 2000 ELSE {part(3)} + 1900 END "
        f"ELSE {part(3)} END"
    )
    return (
        f"CASE WHEN regexp_matches({col}, '{_DATE_PATTERN}') THEN "
        f"CAST(try_strptime(printf('%04d-%02d-%02d', {year}, {part(2)}, {part(1)}), '%Y-%m-%d') AS DATE) END"
    )


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _dbl(col: str) -> str:
    return f"TRY_CAST({col} AS DOUBLE)"


def _dec(col: str) -> str:
    return f"TRY_CAST({col} AS DECIMAL(10,2))"


def _proper(col: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({col}), ' '), "
        f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
    )


_TYPED = {
    "invoice_number": "invoice_number",
    "sales_date": _day_first_date("sales_date"),
    "store_number": _dbl("store_number"),
    "store_name": "store_name",
    "address": "address",
    "city": "city",
    "zipcode": _int("zipcode"),
    "store_location": "store_location",
    "county_number": _dbl("county_number"),
    "county": "county",
    "category": _dbl("category"),
    "category_name": "category_name",
    "vendor_number": _dbl("vendor_number"),
    "vendor_name": "vendor_name",
    "item_number": _dbl("item_number"),
    "description": "description",
    "pack": _int("pack"),
    "bottle_volume": _int("bottle_volume"),
    "item_cost_price": _dec("item_cost_price"),
    "item_retail_price": _dec("item_retail_price"),
    "bottles_sold": _int("bottles_sold"),
    "sales_usd": _dec("sales_usd"),
    "volume_sold_litres": _dec("volume_sold_litres"),
    "volume_sold_gallons": _dec("volume_sold_gallons"),
}
_SALES_COLS = list(_TYPED)
_TYPED_COLS = [c for c, e in _TYPED.items() if e != c]
_CLEAN_COLS = _SALES_COLS + ["latitude", "longitude"]
_FACT_COLS = [
    "invoice_number", "sales_date", "store_number", "county_number", "item_number", "vendor_number",
    "bottles_sold", "volume_sold_litres", "item_cost_price", "item_retail_price", "sales_usd",
]


def _staged(table: str) -> str:
    cols = ", ".join(f"{e} AS {c}" for c, e in _TYPED.items())
    return f"SELECT {cols}, source_file, ingested_at FROM {table}"


_RECODE = """CASE category_name
    WHEN 'Cocktails /RTD' THEN 'Cocktails / RTD'
    WHEN 'American Cordials & Liqueur' THEN 'American Cordials & Liqueurs'
    WHEN 'American Vodkas' THEN 'American Vodka'
    WHEN 'Imported Cordials & Liqueur' THEN 'Imported Cordials & Liqueurs'
    WHEN 'Imported Distilled Spirits Specialty' THEN 'Imported Distilled Spirit Specialty'
    WHEN 'Imported Vodkas' THEN 'Imported Vodka'
    WHEN 'Temporary &  Specialty Packages' THEN 'Temporary & Specialty Packages'
    ELSE category_name END"""


def _clean(staged: str) -> str:
    cols = []
    for c in _SALES_COLS:
        if c == "category_name":
            cols.append(f"{_RECODE} AS category_name")
        elif c == "county":
            cols.append(f"{_proper('county')} AS county")
        else:
            cols.append(c)
    cols += [
        "replace(string_split(store_location, ' ')[3], ')', '') AS latitude",
        "replace(string_split(store_location, ' ')[2], '(', '') AS longitude",
        "source_file",
        "ingested_at",
    ]
    return f"SELECT {', '.join(cols)} FROM {staged}"


_BASE = {
    "staged_sales": _staged("liquor_lines"),
    "clean_sales": _clean("staged_sales"),
    "holidays": "SELECT " + _day_first_date('"Date"') + ' AS date, "Holiday" AS holiday_name FROM holiday_calendar',
    "weather": "SELECT county, state, average_temperature AS climate_temp, latitude_generated, "
               "longitude_generated, year, month FROM county_weather",
    "fact": "SELECT " + ", ".join(f"s.{c}" for c in _FACT_COLS) + ", w.climate_temp FROM clean_sales s "
            "LEFT JOIN weather w ON w.year = year(s.sales_date) AND w.month = month(s.sales_date) "
            "AND w.county = s.county",
    "dim_items": "SELECT DISTINCT item_number, description, category_name, bottle_volume, pack FROM clean_sales",
    "dim_vendors": "SELECT DISTINCT vendor_number, vendor_name FROM clean_sales",
    "dim_counties": "SELECT DISTINCT county_number, county FROM clean_sales",
    "dim_stores": "SELECT DISTINCT store_number, store_name, address, city, zipcode, latitude, longitude "
                  "FROM clean_sales",
    "hol_names": "SELECT DISTINCT date AS sales_date, holiday_name FROM holidays WHERE date IS NOT NULL",
    "dim_time": "SELECT d.sales_date, CAST(day(d.sales_date) AS INTEGER) AS day, "
                "CAST(week(d.sales_date) AS INTEGER) AS week, CAST(month(d.sales_date) AS INTEGER) AS month, "
                "CAST(year(d.sales_date) AS INTEGER) AS year, CAST(dayofweek(d.sales_date) + 1 AS INTEGER) AS weekday, "
                "h.holiday_name IS NOT NULL AS is_holiday, h.holiday_name "
                "FROM (SELECT DISTINCT sales_date FROM clean_sales) d LEFT JOIN hol_names h ON h.sales_date = d.sales_date",
    "daily": "SELECT sales_date, count(*) AS lines, sum(bottles_sold) AS bottles, sum(sales_usd) AS spend "
             "FROM fact WHERE sales_date IS NOT NULL GROUP BY sales_date",
    "calendar": "SELECT CAST(g.d AS DATE) AS sales_date, COALESCE(daily.lines, 0) AS lines, "
                "COALESCE(daily.bottles, 0) AS bottles, COALESCE(daily.spend, 0) AS spend "
                "FROM (SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS d "
                "FROM daily) g LEFT JOIN daily ON daily.sales_date = CAST(g.d AS DATE)",
    "hol_cal": "SELECT c.sales_date, c.spend, c.sales_date IN (SELECT date FROM holidays WHERE date IS NOT NULL) "
               "AS is_holiday FROM calendar c",
    "county_months": "SELECT county_number, year(sales_date) AS y, month(sales_date) AS m, "
                     "CAST(sum(sales_usd) AS DOUBLE) AS spend, avg(climate_temp) AS temp FROM fact "
                     "WHERE climate_temp IS NOT NULL AND sales_usd IS NOT NULL AND sales_date IS NOT NULL "
                     "GROUP BY ALL",
}

_ORDER = list(_BASE)

# Which shared relations each one reads.
_DEPENDS = {
    "staged_sales": [],
    "clean_sales": ["staged_sales"],
    "holidays": [],
    "weather": [],
    "fact": ["clean_sales", "weather"],
    "dim_items": ["clean_sales"],
    "dim_vendors": ["clean_sales"],
    "dim_counties": ["clean_sales"],
    "dim_stores": ["clean_sales"],
    "hol_names": ["holidays"],
    "dim_time": ["clean_sales", "hol_names"],
    "daily": ["fact"],
    "calendar": ["daily"],
    "hol_cal": ["calendar", "holidays"],
    "county_months": ["fact"],
}


def _with(*names: str) -> str:
    """WITH clause holding ``names`` and every relation they read."""
    needed: set[str] = set()

    def visit(n: str) -> None:
        if n not in needed:
            needed.add(n)
            for d in _DEPENDS[n]:
                visit(d)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(f"{n} AS ({_BASE[n]})" for n in _ORDER if n in needed) + "\n"


def _regression() -> str:
    return (
        "count(*) AS county_months, "
        "CASE WHEN count(*) >= 2 AND var_samp(temp) > 0 AND var_samp(spend) > 0 "
        "THEN covar_samp(spend, temp) / sqrt(var_samp(temp) * var_samp(spend)) END AS correlation, "
        "CASE WHEN count(*) >= 2 AND var_samp(temp) > 0 THEN covar_samp(spend, temp) / var_samp(temp) END AS slope"
    )


CLEANSE_SALES = _with("clean_sales") + "SELECT " + ", ".join(_CLEAN_COLS) + " FROM clean_sales"
CLEANSE_HOLIDAYS = _with("holidays") + "SELECT date, holiday_name FROM holidays"
CLEANSE_WEATHER = _with("weather") + "SELECT * FROM weather"
NORMALIZE_COLUMN_NAMES = (
    "SELECT county, state, average_temperature, latitude_generated, longitude_generated, year, month, "
    "source_file FROM county_weather"
)
VALIDATE_WEATHER_SCHEMA = """
SELECT e.column_name, e.expected_position, CAST(c.ordinal_position AS INTEGER) AS actual_position,
       COALESCE(c.ordinal_position = e.expected_position, false) AS passed
FROM (VALUES ('county', 1), ('state', 2), ('average_temperature', 3), ('latitude_generated', 4),
             ('longitude_generated', 5), ('year', 6), ('month', 7)) e(column_name, expected_position)
LEFT JOIN (SELECT column_name, ordinal_position FROM information_schema.columns
           WHERE table_name = 'county_weather') c ON c.column_name = e.column_name
"""

DIM_ITEMS = _with("dim_items") + "SELECT * FROM dim_items"
DIM_VENDORS = _with("dim_vendors") + "SELECT * FROM dim_vendors"
DIM_COUNTIES = _with("dim_counties") + "SELECT * FROM dim_counties"
DIM_STORES = _with("dim_stores") + "SELECT * FROM dim_stores"
DIM_TIME = _with("dim_time") + "SELECT * FROM dim_time"
FILTER_HOLIDAYS = _with("dim_time") + "SELECT * FROM dim_time WHERE is_holiday"
FACT_SALES = _with("fact") + "SELECT * FROM fact"
SALES_WITHOUT_COUNTY = _with("fact") + "SELECT * FROM fact WHERE county_number IS NULL"
PREVIEW_ROWS = _with("fact") + (
    "SELECT * FROM fact ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in _FACT_COLS + ["climate_temp"])
    + " LIMIT 5"
)


def _latest(key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    cols = ", ".join(attrs)
    return _with("clean_sales") + f"""
SELECT {key}, {cols} FROM (
  SELECT {key}, {cols}, row_number() OVER (PARTITION BY {key}
         ORDER BY sales_date DESC NULLS LAST, {order}) AS rn
  FROM clean_sales WHERE {key} IS NOT NULL) WHERE rn = 1"""


DIM_ITEMS_LATEST = _latest("item_number", ["description", "category_name", "bottle_volume", "pack"])
DIM_STORES_LATEST = _latest("store_number", ["store_name", "address", "city", "zipcode", "latitude", "longitude"])
DIM_VENDORS_LATEST = _latest("vendor_number", ["vendor_name"])

SALES_WIDE = _with("fact", "dim_items", "dim_vendors", "dim_counties", "dim_stores", "dim_time") + """
SELECT f.*, i.description, i.category_name, i.bottle_volume, i.pack, v.vendor_name, c.county,
       s.store_name, s.address, s.city, s.zipcode, s.latitude, s.longitude,
       t.day, t.week, t.month, t.year, t.weekday, t.is_holiday, t.holiday_name
FROM fact f
LEFT JOIN dim_items i ON i.item_number = f.item_number
LEFT JOIN dim_vendors v ON v.vendor_number = f.vendor_number
LEFT JOIN dim_counties c ON c.county_number = f.county_number
LEFT JOIN dim_stores s ON s.store_number = f.store_number
LEFT JOIN dim_time t ON t.sales_date = f.sales_date"""

TOP_ITEMS_BY_BOTTLES = _with("fact", "dim_items") + """
SELECT i.description, CAST(sum(f.bottles_sold) AS BIGINT) AS total_bottles_sold
FROM fact f LEFT JOIN dim_items i ON i.item_number = f.item_number
GROUP BY i.description ORDER BY total_bottles_sold DESC NULLS LAST, description ASC NULLS LAST LIMIT 5"""

TOP_COUNTIES_BY_SPEND = _with("fact", "dim_counties") + """
SELECT c.county, CAST(sum(f.sales_usd) AS DECIMAL(20,2)) AS total_spend
FROM fact f LEFT JOIN dim_counties c ON c.county_number = f.county_number
GROUP BY c.county ORDER BY total_spend DESC NULLS LAST, county ASC NULLS LAST LIMIT 5"""

TOP_STORES_BY_SPEND = _with("clean_sales") + """
SELECT t.store_number, n.store_name, n.city, t.lines, t.spend FROM
 (SELECT store_number, count(*) AS lines, CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend
  FROM clean_sales WHERE store_number IS NOT NULL GROUP BY store_number) t
JOIN (SELECT store_number, store_name, city, row_number() OVER (PARTITION BY store_number
      ORDER BY sales_date DESC NULLS LAST, store_name ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
      FROM clean_sales WHERE store_number IS NOT NULL) n ON n.store_number = t.store_number AND n.rn = 1
ORDER BY t.spend DESC NULLS LAST, t.store_number LIMIT 10"""

TOP_VENDORS_BY_SPEND = _with("clean_sales") + """
SELECT t.vendor_number, n.vendor_name, t.spend FROM
 (SELECT vendor_number, CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend
  FROM clean_sales WHERE vendor_number IS NOT NULL GROUP BY vendor_number) t
JOIN (SELECT vendor_number, vendor_name, row_number() OVER (PARTITION BY vendor_number
      ORDER BY sales_date DESC NULLS LAST, vendor_name ASC NULLS LAST) AS rn
      FROM clean_sales WHERE vendor_number IS NOT NULL) n ON n.vendor_number = t.vendor_number AND n.rn = 1
ORDER BY t.spend DESC NULLS LAST, t.vendor_number LIMIT 10"""

TOP_ITEMS_PER_COUNTY = _with("fact") + """
SELECT county_number, CAST(rank AS INTEGER) AS rank, item_number, bottles FROM (
  SELECT county_number, item_number, bottles, row_number() OVER (PARTITION BY county_number
         ORDER BY bottles DESC NULLS LAST, item_number) AS rank
  FROM (SELECT county_number, item_number, CAST(sum(bottles_sold) AS BIGINT) AS bottles FROM fact
        WHERE county_number IS NOT NULL AND item_number IS NOT NULL GROUP BY ALL)) WHERE rank <= 3"""

MONTHLY_COUNTY_SALES = _with("fact") + """
SELECT county_number, CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month,
       count(*) AS lines, CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       CAST(sum(volume_sold_litres) AS DECIMAL(20,2)) AS litres, CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend,
       avg(climate_temp) AS climate_temp
FROM fact WHERE sales_date IS NOT NULL GROUP BY ALL"""

COUNTY_SPEND_PER_STORE = _with("fact") + """
SELECT county_number, count(DISTINCT store_number) AS stores, count(*) AS lines,
       CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend,
       CASE WHEN count(DISTINCT store_number) > 0
            THEN CAST(sum(sales_usd) AS DOUBLE) / count(DISTINCT store_number) END AS spend_per_store
FROM fact GROUP BY county_number"""

VENDOR_SHARE_BY_COUNTY = _with("fact") + """
SELECT county_number, vendor_number, spend,
       CASE WHEN sum(spend) OVER (PARTITION BY county_number) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY county_number) AS DOUBLE) END AS share,
       CAST(rank() OVER (PARTITION BY county_number ORDER BY spend DESC) AS INTEGER) AS rank
FROM (SELECT county_number, vendor_number, CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend FROM fact
      WHERE county_number IS NOT NULL AND vendor_number IS NOT NULL AND sales_usd IS NOT NULL GROUP BY ALL)"""

CATEGORY_SALES_BY_YEAR = _with("clean_sales") + """
SELECT category_name, CAST(year(sales_date) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(bottles_sold) AS BIGINT) AS bottles, CAST(sum(volume_sold_litres) AS DECIMAL(20,2)) AS litres,
       CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend
FROM clean_sales WHERE sales_date IS NOT NULL GROUP BY ALL"""

CATEGORY_MARGIN = _with("clean_sales") + """
SELECT category_name, count(*) AS lines, CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       CAST(sum(sales_usd) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(bottles_sold * item_cost_price) AS DECIMAL(38,2)) AS cost,
       CAST(sum(sales_usd) - sum(bottles_sold * item_cost_price) AS DECIMAL(38,2)) AS margin
FROM clean_sales WHERE bottles_sold IS NOT NULL AND item_cost_price IS NOT NULL AND sales_usd IS NOT NULL
GROUP BY category_name"""

BOTTLE_SIZE_MIX = _with("clean_sales") + """
SELECT year, bottle_volume, lines, bottles, litres,
       CASE WHEN sum(litres) OVER (PARTITION BY year) <> 0
            THEN CAST(litres AS DOUBLE) / CAST(sum(litres) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM (SELECT CAST(year(sales_date) AS INTEGER) AS year, bottle_volume, count(*) AS lines,
             CAST(sum(bottles_sold) AS BIGINT) AS bottles, CAST(sum(volume_sold_litres) AS DECIMAL(20,2)) AS litres
      FROM clean_sales WHERE sales_date IS NOT NULL AND bottle_volume IS NOT NULL
      AND volume_sold_litres IS NOT NULL GROUP BY ALL)"""

NEW_ITEMS_BY_MONTH = _with("clean_sales") + """
SELECT CAST(year(f) AS INTEGER) AS year, CAST(month(f) AS INTEGER) AS month, count(*) AS new_items
FROM (SELECT item_number, min(sales_date) AS f FROM clean_sales
      WHERE item_number IS NOT NULL AND sales_date IS NOT NULL GROUP BY item_number) GROUP BY ALL"""

ITEMS_BOUGHT_TOGETHER = _with("clean_sales") + """
, baskets AS (SELECT DISTINCT left(invoice_number, greatest(length(invoice_number) - 2, 0)) AS basket, item_number
              FROM clean_sales WHERE item_number IS NOT NULL AND invoice_number IS NOT NULL)
, total AS (SELECT count(DISTINCT basket) AS n FROM baskets)
, items AS (SELECT item_number, count(*) AS c FROM baskets GROUP BY ALL)
, pairs AS (SELECT a.item_number AS item_a, b.item_number AS item_b, count(*) AS orders
            FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.item_number < b.item_number GROUP BY ALL)
SELECT item_a, item_b, orders, CAST(orders AS DOUBLE) * n / (CAST(x.c AS DOUBLE) * y.c) AS lift
FROM pairs JOIN items x ON x.item_number = item_a JOIN items y ON y.item_number = item_b CROSS JOIN total
WHERE orders * 1000 >= n"""

ITEM_PRICE_HISTORY = _with("clean_sales") + """
SELECT item_number, item_retail_price, min(sales_date) AS first_date, max(sales_date) AS last_date, count(*) AS lines
FROM clean_sales WHERE item_number IS NOT NULL AND item_retail_price IS NOT NULL AND sales_date IS NOT NULL
GROUP BY ALL"""

ROLLING_WEEKLY_SPEND = _with("fact") + """
, weekly AS (SELECT county_number, CAST(date_trunc('week', sales_date) AS DATE) AS week_start,
                    sum(sales_usd) AS spend
             FROM fact WHERE county_number IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL),
 dense AS (SELECT county_number, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE)
           AS week_start FROM weekly GROUP BY county_number)
SELECT d.county_number, d.week_start, CAST(COALESCE(w.spend, 0) AS DECIMAL(20,2)) AS spend,
       CAST(sum(COALESCE(w.spend, 0)) OVER (PARTITION BY d.county_number ORDER BY d.week_start
            ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS rolling_4wk_spend
FROM dense d LEFT JOIN weekly w ON w.county_number = d.county_number AND w.week_start = d.week_start"""

YEAR_OVER_YEAR_COUNTY_SPEND = _with("fact") + """
, yearly AS (SELECT county_number, CAST(year(sales_date) AS INTEGER) AS year,
                    CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend
             FROM fact WHERE county_number IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL)
SELECT a.county_number, a.year, a.spend, b.spend AS prior_spend,
       CASE WHEN b.spend <> 0 THEN CAST(a.spend AS DOUBLE) / CAST(b.spend AS DOUBLE) - 1 END AS growth
FROM yearly a LEFT JOIN yearly b ON b.county_number = a.county_number AND b.year = a.year - 1"""

DAILY_SALES_CALENDAR = _with("calendar", "holidays") + """
SELECT c.sales_date, CAST(c.lines AS BIGINT) AS lines, CAST(c.bottles AS BIGINT) AS bottles,
       CAST(c.spend AS DECIMAL(20,2)) AS spend, CAST(dayofweek(c.sales_date) + 1 AS INTEGER) AS weekday,
       COALESCE(len(h.names), 0) > 0 AS is_holiday, COALESCE(h.names, []) AS holiday_names
FROM calendar c LEFT JOIN (SELECT date, list_sort(list(DISTINCT holiday_name)) AS names FROM holidays
                           WHERE date IS NOT NULL GROUP BY date) h ON h.date = c.sales_date"""

WEEKDAY_SALES_PROFILE = _with("calendar") + """
SELECT CAST(dayofweek(sales_date) + 1 AS INTEGER) AS weekday, count(*) AS days,
       count(*) FILTER (WHERE lines > 0) AS days_with_sales, CAST(sum(spend) AS DECIMAL(20,2)) AS spend,
       CAST(sum(spend) AS DOUBLE) / count(*) AS mean_daily_spend
FROM calendar GROUP BY ALL"""

HOLIDAY_EFFECT = _with("hol_cal") + """
SELECT s.is_holiday, COALESCE(a.days, 0) AS days, CAST(COALESCE(a.total, 0) AS DECIMAL(20,2)) AS total_spend,
       CASE WHEN COALESCE(a.days, 0) > 0 THEN CAST(a.total AS DOUBLE) / a.days END AS mean_daily_spend
FROM (VALUES (true), (false)) s(is_holiday)
LEFT JOIN (SELECT is_holiday, count(*) AS days, sum(spend) AS total FROM hol_cal GROUP BY is_holiday) a
  ON a.is_holiday = s.is_holiday"""

HOLIDAY_SALES_BY_NAME = _with("hol_cal", "hol_names") + """
, base AS (SELECT CAST(sum(spend) AS DOUBLE) / count(*) AS b FROM hol_cal WHERE NOT is_holiday)
SELECT n.holiday_name, count(*) AS days, CAST(sum(c.spend) AS DECIMAL(20,2)) AS spend,
       CAST(sum(c.spend) AS DOUBLE) / count(*) AS mean_daily_spend,
       CASE WHEN (SELECT b FROM base) <> 0 THEN (CAST(sum(c.spend) AS DOUBLE) / count(*)) / (SELECT b FROM base) END
         AS lift
FROM hol_names n JOIN hol_cal c ON c.sales_date = n.sales_date GROUP BY n.holiday_name"""

HOLIDAY_LEADUP_SALES = _with("hol_cal", "hol_names") + """
, dated AS (
  SELECT c.sales_date, c.spend, dayofweek(c.sales_date) AS weekday,
         (SELECT min(h.sales_date) FROM hol_names h WHERE h.sales_date >= c.sales_date) AS next_holiday
  FROM hol_cal c)
, marked AS (
  SELECT weekday, spend, date_diff('day', CAST(sales_date AS DATE), CAST(next_holiday AS DATE)) AS gap FROM dated)
, normal AS (
  SELECT weekday, CAST(sum(spend) AS DOUBLE) / count(*) AS mean_spend FROM marked
  WHERE gap IS NULL OR gap > 14 GROUP BY weekday)
, summed AS (
  SELECT CAST(gap AS INTEGER) AS days_before, count(*) AS days, CAST(sum(spend) AS DECIMAL(20,2)) AS spend,
         CASE WHEN count(mean_spend) = count(*) THEN sum(mean_spend) END AS expected_spend
  FROM marked LEFT JOIN normal USING (weekday) WHERE gap <= 14 GROUP BY gap)
SELECT *, CASE WHEN expected_spend <> 0 THEN CAST(spend AS DOUBLE) / expected_spend END AS lift FROM summed"""

TEMPERATURE_EFFECT = _with("county_months") + f"SELECT {_regression()} FROM county_months"
TEMPERATURE_EFFECT_BY_COUNTY = _with("county_months") + (
    f"SELECT county_number, {_regression()} FROM county_months WHERE county_number IS NOT NULL GROUP BY county_number"
)

TEMPERATURE_BAND_SALES = _with("fact") + """
SELECT band_low, count(*) AS lines,
       count(DISTINCT (COALESCE(CAST(county_number AS VARCHAR), '<null>'), year(sales_date), month(sales_date)))
         AS county_months,
       CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend,
       CAST(sum(sales_usd) AS DOUBLE) / count(DISTINCT (COALESCE(CAST(county_number AS VARCHAR), '<null>'),
         year(sales_date), month(sales_date))) AS spend_per_county_month
FROM (SELECT *, CAST(floor(climate_temp / 10) * 10 AS DOUBLE) AS band_low FROM fact WHERE climate_temp IS NOT NULL)
GROUP BY band_low"""

WEATHER_MATCH_REPORT = _with("clean_sales", "weather") + """
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN s.sales_date IS NULL THEN 'no_date'
              WHEN s.county IS NULL THEN 'no_county'
              WHEN NOT EXISTS (SELECT 1 FROM weather m WHERE m.year = year(s.sales_date)
                               AND m.month = month(s.sales_date)) THEN 'no_weather_month'
              WHEN w.climate_temp IS NULL THEN 'county_not_found'
              ELSE 'matched' END AS reason
  FROM clean_sales s LEFT JOIN weather w ON w.year = year(s.sales_date) AND w.month = month(s.sales_date)
       AND w.county = s.county) GROUP BY reason"""

UNMATCHED_COUNTY_NAMES = _with("clean_sales") + """
SELECT county, count(*) AS rows FROM clean_sales
WHERE county IS NOT NULL AND county NOT IN (SELECT county FROM county_weather) GROUP BY county"""

CHECK_NON_EMPTY = _with("fact", "dim_items", "dim_vendors", "dim_counties", "dim_stores", "dim_time") + """
SELECT table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, observed, observed >= 1 AS passed
FROM (SELECT 'items' AS table_name, count(*) AS observed FROM dim_items
      UNION ALL SELECT 'vendors', count(*) FROM dim_vendors
      UNION ALL SELECT 'counties', count(*) FROM dim_counties
      UNION ALL SELECT 'stores', count(*) FROM dim_stores
      UNION ALL SELECT 'time', count(*) FROM dim_time
      UNION ALL SELECT 'liquor_sales', count(*) FROM fact)"""

CHECK_NOT_NULL = _with("fact") + """
SELECT 'liquor_sales' AS table_name, 'not_null' AS check_name, 'invoice_number' AS column_name,
       count(*) FILTER (WHERE invoice_number IS NULL) AS observed,
       count(*) FILTER (WHERE invoice_number IS NULL) = 0 AS passed FROM fact"""


def _uniqueness(table: str, source: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}
                              HAVING count(*) > 1)) AS duplicated_keys,
       count({key}) - count(DISTINCT {key}) AS extra_rows FROM {source}"""


CHECK_UNIQUE_KEY = _with("fact", "dim_items", "dim_vendors", "dim_counties", "dim_stores", "dim_time") + (
    "SELECT *, duplicated_keys = 0 AND null_keys = 0 AS passed FROM ("
    + "\nUNION ALL ".join(
        _uniqueness(t, s, k)
        for t, s, k in [
            ("liquor_sales", "fact", "invoice_number"),
            ("items", "dim_items", "item_number"),
            ("vendors", "dim_vendors", "vendor_number"),
            ("counties", "dim_counties", "county_number"),
            ("stores", "dim_stores", "store_number"),
            ("time", "dim_time", "sales_date"),
        ]
    )
    + ")"
)

CHECK_MEASURES = _with("clean_sales") + """
, rules AS (
  SELECT 'sale_amount' AS rule, bottles_sold IS NOT NULL AND item_retail_price IS NOT NULL AND sales_usd IS NOT NULL
           AS ok, abs(sales_usd - CAST(bottles_sold AS DECIMAL(18,0)) * item_retail_price) > 0.01 AS bad
  FROM clean_sales
  UNION ALL
  SELECT 'litres', bottle_volume IS NOT NULL AND bottles_sold IS NOT NULL AND volume_sold_litres IS NOT NULL,
         abs(volume_sold_litres - CAST(bottle_volume AS DECIMAL(18,0)) * bottles_sold / 1000.0) > 0.01
  FROM clean_sales
  UNION ALL
  SELECT 'gallons', bottle_volume IS NOT NULL AND bottles_sold IS NOT NULL AND volume_sold_gallons IS NOT NULL,
         abs(CAST(volume_sold_gallons AS DOUBLE) - CAST(bottle_volume AS DOUBLE) * bottles_sold / 3785.411784) > 0.01
  FROM clean_sales)
SELECT rule, count(*) FILTER (WHERE ok) AS checked, count(*) FILTER (WHERE ok AND bad) AS failed,
       count(*) FILTER (WHERE NOT ok) AS unchecked, count(*) FILTER (WHERE ok AND bad) = 0 AS passed
FROM rules GROUP BY rule"""


def _invalid(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {_TYPED[c]} IS NULL)"


VALIDATE_SALES_FIELDS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS present, "
    f"count(*) FILTER (WHERE {_invalid(c)}) AS invalid, min(CASE WHEN {_invalid(c)} THEN {c} END) AS example "
    f"FROM liquor_lines"
    for c in _TYPED_COLS
)

_REASON = (
    "NULLIF(concat_ws(',', CASE WHEN invoice_number IS NULL OR invoice_number = '' THEN 'invoice_number' END, "
    + ", ".join(f"CASE WHEN {_invalid(c)} THEN '{c}' END" for c in _TYPED_COLS)
    + "), '')"
)

QUARANTINE_BAD_SALES = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM liquor_lines) WHERE reason IS NOT NULL"

_UTC_DATE = "CAST(timezone('UTC', ingested_at) AS DATE)"

FILE_QUALITY_REPORT = f"""
SELECT l.source_file, count(*) AS rows, count(DISTINCT l.invoice_number) AS distinct_invoices,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE {_REASON} IS NOT NULL) AS invalid_rows,
       count(*) FILTER (WHERE date_diff('day', {_TYPED['sales_date']}, {_UTC_DATE}) > 7) AS late_rows,
       min(l.ingested_at) AS first_ingested_at
FROM liquor_lines l
JOIN (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM liquor_lines) GROUP BY source_file) d
  ON d.source_file = l.source_file
GROUP BY l.source_file"""

LATE_LINES_REPORT = f"""
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS lines,
       count(*) FILTER (WHERE delay > 7) AS late_lines, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT {_TYPED['sales_date']} AS d, date_diff('day', {_TYPED['sales_date']}, {_UTC_DATE}) AS delay
      FROM liquor_lines) WHERE d IS NOT NULL GROUP BY ALL"""

_RAW_COLS = _SALES_COLS + ["source_file", "ingested_at"]

DEDUP_SALES_LINES = f"""
SELECT {', '.join(_RAW_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_number ORDER BY ingested_at DESC, source_file DESC,
         {', '.join(c + ' ASC NULLS FIRST' for c in _RAW_COLS)}) AS rn
  FROM liquor_lines WHERE invoice_number IS NOT NULL) WHERE rn = 1"""

_STAGED_NUMERIC = [c for c in _TYPED_COLS if c != "sales_date"]

PROFILE_SHAPE = """
SELECT 'staged_sales' AS table_name, count(*) AS row_count, 24 AS column_count FROM liquor_lines
UNION ALL SELECT 'holiday_calendar', count(*), 2 FROM holiday_calendar
UNION ALL SELECT 'county_weather', count(*), 8 FROM county_weather"""


def _null_rows(table: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(\"{c}\") AS non_null, "
        f"count(*) - count(\"{c}\") AS null_count FROM {source}"
        for c in cols
    )


PROFILE_NULLS = _with("staged_sales") + "\nUNION ALL ".join([
    _null_rows("staged_sales", "staged_sales", _SALES_COLS),
    _null_rows("holiday_calendar", "holiday_calendar", ["Date", "Holiday"]),
    _null_rows("county_weather", "county_weather",
               ["county", "state", "average_temperature", "latitude_generated", "longitude_generated",
                "year", "month", "source_file"]),
])


def _numeric_rows(table: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(\"{c}\") AS count, "
        f"avg(CAST(\"{c}\" AS DOUBLE)) AS mean, stddev_samp(CAST(\"{c}\" AS DOUBLE)) AS std, "
        f"CAST(min(\"{c}\") AS DOUBLE) AS min, "
        f"quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.5) AS p50, "
        f"quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.75) AS p75, CAST(max(\"{c}\") AS DOUBLE) AS max FROM {source}"
        for c in cols
    )


PROFILE_NUMERIC = _with("staged_sales") + "\nUNION ALL ".join([
    _numeric_rows("staged_sales", "staged_sales", _STAGED_NUMERIC),
    _numeric_rows("county_weather", "county_weather",
                  ["average_temperature", "latitude_generated", "longitude_generated", "year", "month"]),
])

PROFILE_DISTINCT_VALUES = _with("staged_sales") + """
SELECT 'staged_sales' AS table_name, 'category_name' AS column_name, category_name AS value, count(*) AS rows
  FROM staged_sales GROUP BY ALL
UNION ALL SELECT 'staged_sales', 'county', county, count(*) FROM staged_sales GROUP BY ALL
UNION ALL SELECT 'staged_sales', 'city', city, count(*) FROM staged_sales GROUP BY ALL
UNION ALL SELECT 'holiday_calendar', 'Holiday', "Holiday", count(*) FROM holiday_calendar GROUP BY ALL
UNION ALL SELECT 'county_weather', 'state', state, count(*) FROM county_weather GROUP BY ALL"""

_FINGERPRINT = "regexp_replace(regexp_replace(lower(value), '[^\\p{L}\\p{Nd}]', '', 'g'), 's$', '')"

FIND_LABEL_VARIANTS = _with("staged_sales") + f"""
, labels AS (SELECT 'staged_sales' AS table_name, 'category_name' AS column_name, category_name AS value
             FROM staged_sales
             UNION ALL SELECT 'staged_sales', 'county', county FROM staged_sales
             UNION ALL SELECT 'holiday_calendar', 'Holiday', "Holiday" FROM holiday_calendar)
SELECT table_name, column_name, {_FINGERPRINT} AS fingerprint, list_sort(list(DISTINCT value)) AS spellings,
       count(*) AS rows
FROM labels WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) >= 2"""

STAR_SCHEMA_BUILD = _with("fact", "dim_items", "dim_vendors", "dim_counties", "dim_stores", "dim_time") + """
SELECT 'items' AS table_name, count(*) AS row_count FROM dim_items
UNION ALL SELECT 'vendors', count(*) FROM dim_vendors
UNION ALL SELECT 'counties', count(*) FROM dim_counties
UNION ALL SELECT 'stores', count(*) FROM dim_stores
UNION ALL SELECT 'time', count(*) FROM dim_time
UNION ALL SELECT 'liquor_sales', count(*) FROM fact"""

SINK_PARTITIONED = _with("fact") + """
SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month, count(*) AS rows
FROM fact GROUP BY ALL"""

_FIRST_ARRIVAL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_number ORDER BY ingested_at, source_file,
       {', '.join(c + ' ASC NULLS FIRST' for c in _RAW_COLS)}) AS rn
  FROM liquor_lines WHERE invoice_number IS NOT NULL) WHERE rn = 1"""

STREAM_INGEST_SALES = (
    "WITH first_lines AS (" + _FIRST_ARRIVAL + "),\n staged_first AS (" + _staged("first_lines")
    + "),\n kept AS (" + _clean("staged_first") + ")\nSELECT " + ", ".join(_CLEAN_COLS)
    + ", source_file, ingested_at FROM kept"
)

STREAM_WEEKLY_COUNTY_TOTALS = (
    "WITH first_lines AS (" + _FIRST_ARRIVAL + "),\n staged_first AS (" + _staged("first_lines")
    + "),\n kept AS (" + _clean("staged_first") + ")\n"
    + """SELECT CAST(date_trunc('week', sales_date) AS DATE) AS week_start, county_number, count(*) AS lines,
       CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend
FROM kept WHERE sales_date IS NOT NULL
  AND ingested_at <= timezone('UTC', CAST(date_trunc('week', sales_date) AS TIMESTAMP) + INTERVAL 21 DAY)
GROUP BY ALL"""
)

ITEM_DESCRIPTION_COMPONENTS = _with("clean_sales").replace("WITH ", "WITH RECURSIVE ", 1) + """
, edges AS (SELECT DISTINCT item_number AS item, description AS d FROM clean_sales
            WHERE item_number IS NOT NULL AND description IS NOT NULL),
 linked AS (SELECT DISTINCT a.item AS a, b.item AS b FROM edges a JOIN edges b ON a.d = b.d),
 reach(a, b) AS (SELECT a, b FROM linked
                 UNION SELECT r.a, l.b FROM reach r JOIN linked l ON l.a = r.b),
 items AS (SELECT DISTINCT item_number AS item FROM clean_sales WHERE item_number IS NOT NULL),
 comp AS (SELECT i.item, COALESCE(min(r.b), i.item) AS c FROM items i LEFT JOIN reach r ON r.a = i.item
          GROUP BY i.item),
 sizes AS (SELECT c, count(*) AS items FROM comp GROUP BY c),
 descs AS (SELECT comp.c, count(DISTINCT edges.d) AS descriptions FROM edges JOIN comp ON comp.item = edges.item
           GROUP BY comp.c)
SELECT comp.item AS item_number, comp.c AS component_id, sizes.items, COALESCE(descs.descriptions, 0) AS descriptions
FROM comp JOIN sizes ON sizes.c = comp.c LEFT JOIN descs ON descs.c = comp.c"""

_SALES_LIST = ", ".join(_SALES_COLS)

INVOICE_CORRECTIONS = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY invoice_number ORDER BY ingested_at, source_file,
      {', '.join(c + ' ASC NULLS FIRST' for c in _RAW_COLS)}) AS rf,
    row_number() OVER (PARTITION BY invoice_number ORDER BY ingested_at DESC, source_file DESC,
      {', '.join(c + ' ASC NULLS FIRST' for c in _RAW_COLS)}) AS rl
  FROM liquor_lines WHERE invoice_number IS NOT NULL),
 counts AS (SELECT invoice_number, count(DISTINCT ({_SALES_LIST})) AS versions, count(*) AS deliveries
            FROM liquor_lines WHERE invoice_number IS NOT NULL GROUP BY invoice_number)
SELECT c.invoice_number, c.versions, c.deliveries, f.source_file AS first_source_file,
       l.source_file AS latest_source_file, f.bottles_sold AS first_bottles_sold,
       l.bottles_sold AS latest_bottles_sold, f.sales_usd AS first_sales_usd, l.sales_usd AS latest_sales_usd,
       concat_ws(',', {', '.join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _SALES_COLS)})
         AS changed_columns
FROM counts c JOIN ranked f ON f.invoice_number = c.invoice_number AND f.rf = 1
JOIN ranked l ON l.invoice_number = c.invoice_number AND l.rl = 1
WHERE c.versions > 1"""

_REST_COLS = [c for c in _CLEAN_COLS if c not in _FACT_COLS]


def _time_over(dates: str) -> str:
    return (
        "SELECT d.sales_date, CAST(day(d.sales_date) AS INTEGER) AS day, CAST(week(d.sales_date) AS INTEGER) AS week, "
        "CAST(month(d.sales_date) AS INTEGER) AS month, CAST(year(d.sales_date) AS INTEGER) AS year, "
        "CAST(dayofweek(d.sales_date) + 1 AS INTEGER) AS weekday, h.holiday_name IS NOT NULL AS is_holiday, "
        f"h.holiday_name FROM (SELECT DISTINCT sales_date FROM {dates}) d "
        "LEFT JOIN hol_names h ON h.sales_date = d.sales_date"
    )


APPEND_WEEKLY = (
    _with("fact", "dim_items", "dim_vendors", "dim_counties", "dim_stores", "dim_time", "weather")
    + ", batch_staged AS (" + _staged("liquor_batch") + ")"
    + ", batch_clean AS (" + _clean("batch_staged") + ")"
    + """, batch_fact AS (SELECT b.*, w.climate_temp FROM batch_clean b LEFT JOIN weather w
        ON w.year = year(b.sales_date) AND w.month = month(b.sales_date) AND w.county = b.county),
 new_lines AS (SELECT * FROM batch_fact
               WHERE invoice_number NOT IN (SELECT invoice_number FROM fact WHERE invoice_number IS NOT NULL)),
 kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_number ORDER BY """
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _FACT_COLS + ["climate_temp"] + _REST_COLS)
    + """) AS rn FROM new_lines) WHERE rn = 1),
 items2 AS (SELECT * FROM dim_items UNION SELECT item_number, description, category_name, bottle_volume, pack FROM kept),
 vendors2 AS (SELECT * FROM dim_vendors UNION SELECT vendor_number, vendor_name FROM kept),
 counties2 AS (SELECT * FROM dim_counties UNION SELECT county_number, county FROM kept),
 stores2 AS (SELECT * FROM dim_stores UNION
             SELECT store_number, store_name, address, city, zipcode, latitude, longitude FROM kept),
 dates2 AS (SELECT sales_date FROM dim_time UNION SELECT sales_date FROM kept),
 time2 AS (""" + _time_over("dates2") + """),
 blocked AS (SELECT count(*) FILTER (WHERE invoice_number IS NULL) > 0 AS b FROM liquor_batch),
 counts AS (
   SELECT 'items' AS table_name, (SELECT count(*) FROM dim_items) AS before, (SELECT count(*) FROM items2) AS after
   UNION ALL SELECT 'vendors', (SELECT count(*) FROM dim_vendors), (SELECT count(*) FROM vendors2)
   UNION ALL SELECT 'counties', (SELECT count(*) FROM dim_counties), (SELECT count(*) FROM counties2)
   UNION ALL SELECT 'stores', (SELECT count(*) FROM dim_stores), (SELECT count(*) FROM stores2)
   UNION ALL SELECT 'time', (SELECT count(*) FROM dim_time), (SELECT count(*) FROM time2)
   UNION ALL SELECT 'liquor_sales', (SELECT count(*) FROM fact), (SELECT count(*) FROM fact) + (SELECT count(*) FROM kept))
SELECT table_name, CASE WHEN (SELECT b FROM blocked) THEN before ELSE after END AS row_count,
       CASE WHEN (SELECT b FROM blocked) THEN 0 ELSE after - before END AS added
FROM counts"""
)

# --------------------------------------------------------------------------
# Refresh and market questions
# --------------------------------------------------------------------------

def _current(name: str, source: str) -> str:
    """Relations with the current line of every invoice of ``source``, raw and cleaned."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in _RAW_COLS)
    return (
        f"{name}_raw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_number "
        f"ORDER BY ingested_at DESC, source_file DESC, {order}) AS rn FROM {source} "
        f"WHERE invoice_number IS NOT NULL) WHERE rn = 1), "
        f"{name}_staged AS ({_staged(name + '_raw')}), {name} AS ({_clean(name + '_staged')})"
    )


_BOTH = f"SELECT {', '.join(_RAW_COLS)} FROM liquor_lines UNION ALL SELECT {', '.join(_RAW_COLS)} FROM liquor_batch"

_COUNTY_DAYS = """SELECT sales_date, county_number, count(*) AS lines, count(DISTINCT store_number) AS stores,
    CAST(sum(bottles_sold) AS BIGINT) AS bottles, CAST(sum(sales_usd) AS DECIMAL(20,2)) AS spend FROM {} GROUP BY ALL"""

REFRESH_DASHBOARD = f"""
WITH {_current('before_batch', 'liquor_lines')}, both_tables AS ({_BOTH}), {_current('after_batch', 'both_tables')},
 old AS ({_COUNTY_DAYS.format('before_batch')}), new AS ({_COUNTY_DAYS.format('after_batch')})
SELECT *, NOT EXISTS (SELECT 1 FROM old WHERE old.sales_date IS NOT DISTINCT FROM new.sales_date
    AND old.county_number IS NOT DISTINCT FROM new.county_number AND old.lines = new.lines AND old.stores = new.stores
    AND old.bottles IS NOT DISTINCT FROM new.bottles AND old.spend IS NOT DISTINCT FROM new.spend) AS changed
FROM new"""

STORE_NEIGHBOURHOODS = _with("clean_sales") + """, located AS (
  SELECT store_number, sales_date, sales_usd, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM clean_sales WHERE store_number IS NOT NULL),
 places AS (SELECT store_number, lat, lon FROM (
   SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY sales_date DESC NULLS LAST, lat, lon) AS rn
   FROM located WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) WHERE rn = 1),
 stores AS (SELECT p.*, s.spend FROM places p JOIN (
   SELECT store_number, CAST(COALESCE(sum(sales_usd), 0) AS DECIMAL(20,2)) AS spend FROM located GROUP BY ALL) s USING (store_number)),
 pairs AS (SELECT a.store_number, b.spend, 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
   FROM stores a JOIN stores b ON a.store_number <> b.store_number)
SELECT s.store_number, s.spend, count(*) FILTER (WHERE km <= 5) AS nearby_stores,
       CAST(COALESCE(sum(p.spend) FILTER (WHERE km <= 5), 0) AS DECIMAL(22,2)) AS nearby_spend, min(km) AS nearest_km
FROM stores s LEFT JOIN pairs p USING (store_number) GROUP BY s.store_number, s.spend"""

_LABEL = "CASE lower(trim(category_name))" + "".join(
    f" WHEN '{old}' THEN '{new}'" for old, new in [
        ("cocktails /rtd", "cocktails / rtd"),
        ("american cordials & liqueur", "american cordials & liqueurs"),
        ("american vodkas", "american vodka"),
        ("imported cordials & liqueur", "imported cordials & liqueurs"),
        ("imported distilled spirits specialty", "imported distilled spirit specialty"),
        ("imported vodkas", "imported vodka"),
        ("temporary &  specialty packages", "temporary & specialty packages"),
    ]
) + " ELSE lower(trim(category_name)) END"

VENDOR_PROSPECTS = _with("clean_sales") + f""", bought AS (
  SELECT vendor_number, store_number, COALESCE({_LABEL}, '(none)') AS category, sum(sales_usd) AS spend FROM clean_sales
  WHERE vendor_number IS NOT NULL AND store_number IS NOT NULL AND sales_usd > 0 GROUP BY ALL),
 shares AS (SELECT vendor_number, category,
     CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY category) AS DOUBLE) AS share
   FROM (SELECT vendor_number, category, sum(spend) AS spend FROM bought GROUP BY ALL)),
 by_store AS (SELECT store_number, category, sum(spend) AS spend FROM bought GROUP BY ALL)
SELECT vendor_number, store_number, CAST(sum(spend) AS DECIMAL(20,2)) AS category_spend,
       sum(CAST(spend AS DOUBLE) * share) AS expected_spend
FROM by_store JOIN shares USING (category)
WHERE (vendor_number, store_number) NOT IN (SELECT (vendor_number, store_number) FROM bought)
GROUP BY ALL"""

_ORDERS = """orders AS (SELECT * FROM clean_sales WHERE store_number IS NOT NULL AND item_number IS NOT NULL
    AND sales_date IS NOT NULL AND bottles_sold > 0)"""

DROPPED_ITEMS = _with("clean_sales") + f""", {_ORDERS},
 days AS (SELECT *, sales_date - lag(sales_date) OVER (PARTITION BY store_number, item_number ORDER BY sales_date) AS gap
    FROM (SELECT store_number, item_number, sales_date, sum(bottles_sold) AS bottles FROM orders GROUP BY ALL)),
 pairs AS (SELECT store_number, item_number, count(*) AS order_dates, CAST(sum(bottles) AS BIGINT) AS bottles,
    max(sales_date) AS last_order, CAST(max(gap) AS INTEGER) AS longest_gap,
    CAST((SELECT max(sales_date) FROM orders) - max(sales_date) AS INTEGER) AS silent_days FROM days GROUP BY ALL)
SELECT * FROM pairs p WHERE order_dates >= 3 AND silent_days > 2 * longest_gap
  AND EXISTS (SELECT 1 FROM pairs o WHERE o.store_number = p.store_number AND o.item_number <> p.item_number
              AND o.last_order > p.last_order)
  AND EXISTS (SELECT 1 FROM pairs o WHERE o.item_number = p.item_number AND o.store_number <> p.store_number
              AND o.last_order > p.last_order)"""

LAUNCH_UPTAKE = _with("clean_sales") + f""", {_ORDERS},
 ends AS (SELECT min(sales_date) AS earliest, max(sales_date) AS latest FROM orders),
 launches AS (SELECT item_number, min(sales_date) AS launch_date FROM orders GROUP BY ALL),
 stores AS (SELECT item_number, launch_date, store_number, min(sales_date) - launch_date AS first_day,
    count(DISTINCT sales_date) FILTER (WHERE sales_date - launch_date < 182) AS dates
    FROM orders JOIN launches USING (item_number) GROUP BY item_number, launch_date, store_number)
SELECT item_number, launch_date,
  CASE WHEN launch_date + 27 <= latest THEN count(*) FILTER (WHERE first_day < 28) END AS stores_4w,
  CASE WHEN launch_date + 90 <= latest THEN count(*) FILTER (WHERE first_day < 91) END AS stores_13w,
  CASE WHEN launch_date + 181 <= latest THEN count(*) FILTER (WHERE first_day < 182) END AS stores_26w,
  CASE WHEN launch_date + 181 <= latest THEN count(*) FILTER (WHERE dates >= 2) END AS reordering_stores
FROM stores, ends WHERE launch_date - earliest >= 91 GROUP BY item_number, launch_date, latest"""

CATEGORY_SEASONALITY = _with("clean_sales") + f""", dated AS (
  SELECT {_LABEL} AS category, date_trunc('month', sales_date) AS m, bottles_sold FROM clean_sales
  WHERE category_name IS NOT NULL AND sales_date IS NOT NULL),
 months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM dated),
 monthly AS (SELECT c.category, months.m, CAST(COALESCE(sum(bottles_sold), 0) AS DOUBLE) AS v
   FROM (SELECT DISTINCT category FROM dated) c CROSS JOIN months
   LEFT JOIN dated d ON d.category = c.category AND d.m = months.m GROUP BY ALL),
 trends AS (SELECT a.category, a.m, a.v, sum(b.v * CASE WHEN abs(datediff('month', a.m, b.m)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
   FROM monthly a JOIN monthly b ON a.category = b.category AND abs(datediff('month', a.m, b.m)) <= 6
   GROUP BY ALL HAVING count(*) = 13)
SELECT category, CAST(month(m) AS INTEGER) AS month, count(*) AS years,
       CASE WHEN sum(trend) > 0 THEN sum(v) / sum(trend) END AS seasonal_index FROM trends GROUP BY ALL"""


# Query name -> reference SQL.
REFERENCE_SQL = {
    "cleanse_sales": CLEANSE_SALES,
    "cleanse_holidays": CLEANSE_HOLIDAYS,
    "cleanse_weather": CLEANSE_WEATHER,
    "normalize_column_names": NORMALIZE_COLUMN_NAMES,
    "validate_weather_schema": VALIDATE_WEATHER_SCHEMA,
    "dim_items": DIM_ITEMS,
    "dim_vendors": DIM_VENDORS,
    "dim_counties": DIM_COUNTIES,
    "dim_stores": DIM_STORES,
    "dim_time": DIM_TIME,
    "dim_items_latest": DIM_ITEMS_LATEST,
    "dim_stores_latest": DIM_STORES_LATEST,
    "dim_vendors_latest": DIM_VENDORS_LATEST,
    "fact_sales": FACT_SALES,
    "filter_holidays": FILTER_HOLIDAYS,
    "sales_without_county": SALES_WITHOUT_COUNTY,
    "preview_rows": PREVIEW_ROWS,
    "top_items_by_bottles": TOP_ITEMS_BY_BOTTLES,
    "top_counties_by_spend": TOP_COUNTIES_BY_SPEND,
    "top_stores_by_spend": TOP_STORES_BY_SPEND,
    "top_vendors_by_spend": TOP_VENDORS_BY_SPEND,
    "top_items_per_county": TOP_ITEMS_PER_COUNTY,
    "monthly_county_sales": MONTHLY_COUNTY_SALES,
    "county_spend_per_store": COUNTY_SPEND_PER_STORE,
    "vendor_share_by_county": VENDOR_SHARE_BY_COUNTY,
    "category_sales_by_year": CATEGORY_SALES_BY_YEAR,
    "category_margin": CATEGORY_MARGIN,
    "bottle_size_mix": BOTTLE_SIZE_MIX,
    "new_items_by_month": NEW_ITEMS_BY_MONTH,
    "items_bought_together": ITEMS_BOUGHT_TOGETHER,
    "item_price_history": ITEM_PRICE_HISTORY,
    "rolling_weekly_spend": ROLLING_WEEKLY_SPEND,
    "year_over_year_county_spend": YEAR_OVER_YEAR_COUNTY_SPEND,
    "daily_sales_calendar": DAILY_SALES_CALENDAR,
    "weekday_sales_profile": WEEKDAY_SALES_PROFILE,
    "holiday_effect": HOLIDAY_EFFECT,
    "holiday_sales_by_name": HOLIDAY_SALES_BY_NAME,
    "holiday_leadup_sales": HOLIDAY_LEADUP_SALES,
    "temperature_effect": TEMPERATURE_EFFECT,
    "temperature_effect_by_county": TEMPERATURE_EFFECT_BY_COUNTY,
    "temperature_band_sales": TEMPERATURE_BAND_SALES,
    "weather_match_report": WEATHER_MATCH_REPORT,
    "unmatched_county_names": UNMATCHED_COUNTY_NAMES,
    "check_non_empty": CHECK_NON_EMPTY,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique_key": CHECK_UNIQUE_KEY,
    "check_measures": CHECK_MEASURES,
    "validate_sales_fields": VALIDATE_SALES_FIELDS,
    "quarantine_bad_sales": QUARANTINE_BAD_SALES,
    "file_quality_report": FILE_QUALITY_REPORT,
    "late_lines_report": LATE_LINES_REPORT,
    "dedup_sales_lines": DEDUP_SALES_LINES,
    "invoice_corrections": INVOICE_CORRECTIONS,
    "profile_shape": PROFILE_SHAPE,
    "profile_nulls": PROFILE_NULLS,
    "profile_numeric": PROFILE_NUMERIC,
    "profile_distinct_values": PROFILE_DISTINCT_VALUES,
    "find_label_variants": FIND_LABEL_VARIANTS,
    "star_schema_build": STAR_SCHEMA_BUILD,
    "append_weekly": APPEND_WEEKLY,
    "sink_partitioned": SINK_PARTITIONED,
    "stream_ingest_sales": STREAM_INGEST_SALES,
    "stream_weekly_county_totals": STREAM_WEEKLY_COUNTY_TOTALS,
    "item_description_components": ITEM_DESCRIPTION_COMPONENTS,
    "refresh_dashboard": REFRESH_DASHBOARD,
    "store_neighbourhoods": STORE_NEIGHBOURHOODS,
    "vendor_prospects": VENDOR_PROSPECTS,
    "dropped_items": DROPPED_ITEMS,
    "launch_uptake": LAUNCH_UPTAKE,
    "category_seasonality": CATEGORY_SEASONALITY,
}
