"""Declared schemas and fixed values of the liquor-sales star schema."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL_10_2 = T.DecimalType(10, 2)

# The 24 positional sales fields and their declared types, in file order.
SALES_SCHEMA: list[tuple[str, T.DataType]] = [
    ("invoice_number", T.StringType()),
    ("sales_date", T.DateType()),
    ("store_number", T.DoubleType()),
    ("store_name", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("zipcode", T.IntegerType()),
    ("store_location", T.StringType()),
    ("county_number", T.DoubleType()),
    ("county", T.StringType()),
    ("category", T.DoubleType()),
    ("category_name", T.StringType()),
    ("vendor_number", T.DoubleType()),
    ("vendor_name", T.StringType()),
    ("item_number", T.DoubleType()),
    ("description", T.StringType()),
    ("pack", T.IntegerType()),
    ("bottle_volume", T.IntegerType()),
    ("item_cost_price", DECIMAL_10_2),
    ("item_retail_price", DECIMAL_10_2),
    ("bottles_sold", T.IntegerType()),
    ("sales_usd", DECIMAL_10_2),
    ("volume_sold_litres", DECIMAL_10_2),
    ("volume_sold_gallons", DECIMAL_10_2),
]

SALES_COLUMNS = [name for name, _ in SALES_SCHEMA]

# Sales fields whose declared type is not a string; they are the ones that can
# fail typing.
TYPED_SALES_COLUMNS = [name for name, t in SALES_SCHEMA if not isinstance(t, T.StringType)]

# Delivery metadata carried by every staged sales row.
DELIVERY_COLUMNS = ["source_file", "ingested_at"]
RAW_SALES_COLUMNS = SALES_COLUMNS + DELIVERY_COLUMNS

# Columns a cleaned sales row adds after the 24 typed fields.
LOCATION_COLUMNS = ["latitude", "longitude"]
CLEAN_SALES_COLUMNS = SALES_COLUMNS + LOCATION_COLUMNS

# Older category spellings and the current spelling each one is recoded to.
# Matching is exact and case-sensitive; the last one has two spaces after '&'.
CATEGORY_SPELLINGS = {
    "Cocktails /RTD": "Cocktails / RTD",
    "American Cordials & Liqueur": "American Cordials & Liqueurs",
    "American Vodkas": "American Vodka",
    "Imported Cordials & Liqueur": "Imported Cordials & Liqueurs",
    "Imported Distilled Spirits Specialty": "Imported Distilled Spirit Specialty",
    "Imported Vodkas": "Imported Vodka",
    "Temporary &  Specialty Packages": "Temporary & Specialty Packages",
}

# Holiday file keys and their modelled names.
HOLIDAY_RENAMES = {"Date": "date", "Holiday": "holiday_name"}

# Weather columns in their expected order, and the modelled name of the measure.
WEATHER_COLUMNS = [
    "county",
    "state",
    "average_temperature",
    "latitude_generated",
    "longitude_generated",
    "year",
    "month",
]
# The same fields as the monthly weather files name and type them.
WEATHER_FILE_SCHEMA = (
    "County string, State string, `Average Temperature` double, `Latitude (generated)` double, "
    "`Longitude (generated)` double, Year int, Month int"
)

WEATHER_RENAMES = {"average_temperature": "climate_temp"}

# Star-schema tables: name -> columns.
ITEM_COLUMNS = ["item_number", "description", "category_name", "bottle_volume", "pack"]
VENDOR_COLUMNS = ["vendor_number", "vendor_name"]
COUNTY_COLUMNS = ["county_number", "county"]
STORE_COLUMNS = [
    "store_number",
    "store_name",
    "address",
    "city",
    "zipcode",
    "latitude",
    "longitude",
]
TIME_COLUMNS = [
    "sales_date",
    "day",
    "week",
    "month",
    "year",
    "weekday",
    "is_holiday",
    "holiday_name",
]
FACT_COLUMNS = [
    "invoice_number",
    "sales_date",
    "store_number",
    "county_number",
    "item_number",
    "vendor_number",
    "bottles_sold",
    "volume_sold_litres",
    "item_cost_price",
    "item_retail_price",
    "sales_usd",
    "climate_temp",
]

# Output table names of the star schema, in build order.
STAR_TABLES = ["items", "vendors", "counties", "stores", "time", "liquor_sales"]

# Natural key of each star table.
STAR_KEYS = {
    "liquor_sales": "invoice_number",
    "items": "item_number",
    "vendors": "vendor_number",
    "counties": "county_number",
    "stores": "store_number",
    "time": "sales_date",
}

# Millilitres per US gallon, used by the documented gallons formula.
ML_PER_GALLON = "3785.411784"
