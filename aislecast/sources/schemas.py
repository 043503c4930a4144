"""Explicit schemas for the input tables. Schema inference is never used."""

# A *pair* is a store-item combination, which identifies one time series to forecast.
PAIR_KEYS = ["store_nbr", "item_nbr"]
PAIR_DAY_KEYS = [*PAIR_KEYS, "salesdate"]

UNITS = "decimal(18,3)"
# The forecast file that the business rules adjust.
BASE_FORECAST_FILE = "base"
# The table where ingestion jobs persist the sales history.
STORED_SALES_TABLE = "sales"

SCHEMAS = {
    "daily_sales": (
        "row_id bigint, salesdate date, store_nbr bigint, item_nbr bigint, "
        "unit_sales decimal(18,3), onpromotion boolean"
    ),
    "future_days": "row_id bigint, salesdate date, store_nbr bigint, item_nbr bigint, onpromotion boolean",
    "sales_feed": "line_id bigint, file_name string, raw_line string",
    "products": "item_nbr bigint, item_family string, item_class int, perishable int",
    "stores": "store_nbr bigint, city string, store_state string, store_type string, store_cluster int",
    "store_traffic": "salesdate date, store_nbr bigint, txn_count int",
    "forecast_files": "row_id bigint, file_name string, unit_sales decimal(15,4)",
    "holdout_forecast": "store_nbr bigint, item_nbr bigint, salesdate date, pred_sales decimal(15,4)",
    "fiscal_weeks": (
        "yearplusweekno bigint, fiscalyear int, fiscalquarter int, fiscalperiod int, fiscalweek int, "
        "startdate date, enddate date"
    ),
    "weather_days": "yearmoda bigint, temperature double, visibility double, rainfall double",
    "page_visits": "page_key string, visits array<bigint>",
    "page_requests": "request_id bigint, request_key string",
    "policies": (
        "policy_id bigint, claimed int, ind_01 int, ind_02_cat int, ind_03 int, ind_04_cat int, ind_05_bin int, "
        "reg_01 double, car_01_cat int, car_02_cat int, car_03 double, calc_01 double, calc_02 int"
    ),
}

# Deduplication keys for the tables that may contain duplicate rows.
DEDUP_KEYS = {
    "daily_sales": PAIR_DAY_KEYS,
    "stores": ["store_nbr"],
    "store_traffic": ["store_nbr", "salesdate"],
    "forecast_files": ["row_id", "file_name"],
    "holdout_forecast": PAIR_DAY_KEYS,
}
