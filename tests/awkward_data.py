"""Copy a data directory and add edge-case rows that violate every assumption the tables do not guarantee.

All added rows, including the malformed feed lines, are synthetic test data.
"""

from pathlib import Path

import duckdb

from aislecast.sources.schemas import SCHEMAS

LARGE_ID = 9_000_000_000

# store, item, start date, end date, step in days, units, promotion (the last two are SQL expressions over date d)
SERIES = [
    # A constant series with 64-bit ids, and a series with only returns and zero sales.
    (LARGE_ID, LARGE_ID, "2016-01-01", "2017-08-15", 1, "4", "false"),
    (1, 901, "2017-03-01", "2017-08-15", 5, "-(day(d) % 2)", "NULL"),
    # History that starts before 2013 and extends past the forecast horizon.
    (1, 902, "2012-11-03", "2017-09-20", 3, "day(d) / 8", "day(d) % 4 = 0"),
    # Store-item pairs with sales only before, or only after, all windows.
    (2, 902, "2012-05-01", "2013-04-30", 91, "3", "true"),
    (3, 902, "2017-10-01", "2017-10-02", 1, "3", "true"),
    # Promoted every Wednesday; the second series has one null promotion flag.
    (1, 903, "2015-07-01", "2017-08-15", 2, "month(d)", "isodow(d) = 3"),
    (
        2,
        903,
        "2017-01-04",
        "2017-08-09",
        7,
        "2",
        "CASE WHEN d <> DATE '2017-03-01' THEN true END",
    ),
    # Items that stopped selling: tied, exactly at a threshold, on band boundaries, and exempt.
    (4, 904, "2017-06-01", "2017-07-15", 1, "10.1", "false"),
    (3, 904, "2017-08-01", "2017-08-03", 1, "10.1", "false"),
    (2, 904, "2017-06-01", "2017-07-20", 1, "5", "false"),
    (1, 904, "2017-06-01", "2017-08-09", 1, "50.001", "true"),
    (9, 30000001, "2017-06-01", "2017-07-20", 1, "70", "false"),
    # Product launches: positive sales, zero net sales, and sales resuming after a long gap.
    (1, 905, "2017-08-07", "2017-08-15", 2, "7", "false"),
    (1, 906, "2017-08-08", "2017-08-10", 1, "[0.1, 0.2, -0.3][day(d) - 7]", "false"),
    (3, 905, "2015-08-10", "2017-08-09", 730, "1", "false"),
    # An item and a store missing from the dimension tables, with an extreme order quantity.
    (
        777,
        999,
        "2017-05-20",
        "2017-08-14",
        2,
        "CASE WHEN day(d) = 15 THEN 900000000000 ELSE 1 END",
        "day(d) < 9",
    ),
]
# store, item, promotion (a SQL expression over the forecast day offset n)
OFFERS = [
    (LARGE_ID, LARGE_ID, "n NOT IN (0, 5, 6, 15)"),
    (1, 901, "n > 1"),
    (1, 902, "n % 2 = 0"),
    (3, 902, "true"),
    (1, 903, "n = 7"),
    (2, 903, "false"),
    *[(store, 904, "n <> 8") for store in (1, 2, 3, 4)],
    (2, 905, "false"),
    (2, 906, "false"),
    (777, 999, "n < 3"),
    (778, 907, "false"),
]
FEED_LINES = [
    '"id"\r',
    "id",
    "ID,date",
    '"id,date',
    "\r",
    "1,2016-02-29,1,901,1,TRUE",
    "2,2016-02-29,1,901,-0.5,",
    '"3","2017-03-01","01","901","0",""\r',
    "4,2017-06-01,4,904,10.100,false",
    "5,2017-06-02,4,904,10.1,",
    "6,2017-02-29,1,1,1,true",
    "7,1899-12-31,1,1,1,true",
    "8,1900-01-01,1,1,999999999999999.999,true",
    "9,2017-01-01,1,1,1.,true",
    "10,2017-01-01,1,1,1.0001,true",
    "11,2017-01-01,1,1,1,true\n",
    "12,2017-01-01,1,1,1,true\r\r",
    '13,2017-01-01,1,1,1,"',
    '""14"",2017-01-01,1,1,1,true',
    "15,2017-01-01,1,1,1,falſe",
    "16,2017-01-01, 1,1,1,true",
    "1234567890123456789,2017-01-01,1,1,1,true",
    None,
]
EXTRA_ROWS_SQL = f"""
INSERT INTO daily_sales SELECT daily_sales.* FROM daily_sales, range(500) WHERE item_nbr = 905 AND day(salesdate) = 9;
INSERT INTO products VALUES
    ({LARGE_ID}, 'dry Pantry  ', 7, 1), (901, 'DRY PANTRY', 7, 0), (902, ' DRY PANTRY', 10, 1), (903, '', 7, 0),
    (904, 'ÉPICES, "FINES"', -2, 1), (905, '😀', 100, 0), (906, '～', 100, 0), (907, 'NEVER SOLD', 7, 0);
INSERT INTO stores VALUES ({LARGE_ID}, '', 'ß', 'a', -1), ({LARGE_ID}, '', 'ß', 'a', -1);
INSERT INTO store_traffic VALUES
    ('2017-09-09', 1, NULL), ('2017-09-10', 1, 2147483647), ('2017-09-10', 777, 2147483647), ('2017-09-10', {LARGE_ID}, 1);
INSERT INTO forecast_files
    SELECT row_id, 'base', [0, NULL, 1.0005, -2.0025, 99999999999.9999][row_id % 7 + 1]
    FROM future_days WHERE row_id > {LARGE_ID} AND row_id % 7 < 5;
INSERT INTO forecast_files
    SELECT row_id, ['rerun', 'manual', 'Manual'][row_id % 3 + 1], nullif(row_id % 4, 1)
    FROM future_days WHERE row_id > {LARGE_ID};
INSERT INTO holdout_forecast VALUES
    (1, 904, '2017-07-26', NULL), (1, 904, '2017-07-27', -0.0005), (1, 904, '2017-06-05', 3.1415),
    (777, 999, '2017-07-27', 2), (1, 907, '2017-09-03', 0), (1, 902, '2017-08-18', 1), (1, 902, '2017-08-18', 1);
INSERT INTO fiscal_weeks VALUES (201760, 2017, 2, 5, 60, '2017-05-31', '2017-06-06');
UPDATE fiscal_weeks SET startdate = startdate + 2 WHERE yearplusweekno = 201724;
DELETE FROM fiscal_weeks WHERE yearplusweekno = 201532;
INSERT INTO weather_days VALUES (20170231, 1, 1, 1), (-5, 1, 1, 1), (2017, 1, 1, 1), (9000000000000000000, 1, 1, 1);
INSERT INTO page_visits VALUES
    ('___', []), ('a_b_c', [1]), ('😀_x_y_z', [NULL]), ('～_x_Y_z', [3, NULL]),
    (' a,"b"__c_x_y_z ', [5, NULL, NULL, NULL]),
    ('line' || chr(10) || 'break_x_y_z', [1, 2, NULL, NULL]), ('huge_x_y_z', [9007199254740993, 2, 3, 0, NULL]);
INSERT INTO policies VALUES
    ({LARGE_ID}, NULL, -1, -1, -1, -1, -1, -1, -1, -1, -1, -1, -1),
    ({LARGE_ID + 1}, NULL, 1, 77, 1, -9, 0, 0.5, 1, 500, 0.5, 0.5, 1);
"""


def build(source_dir: Path, target_dir: Path) -> str:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    conn.execute(f"CREATE SEQUENCE ids START {LARGE_ID + 1}")
    for store, item, start_date, end_date, step_days, units, promotion in SERIES:
        conn.execute(
            f"""
            DELETE FROM daily_sales WHERE store_nbr = {store} AND item_nbr = {item};
            INSERT INTO daily_sales SELECT nextval('ids'), d, {store}, {item}, {units}, {promotion}
            FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL {step_days} DAY) AS days(d)"""
        )
    for store, item, promotion in OFFERS:
        conn.execute(f"""
            INSERT INTO future_days SELECT nextval('ids'), DATE '2017-08-16' + n::INTEGER, {store}, {item}, {promotion}
            FROM range(16) AS days(n)""")
    conn.execute(
        "INSERT INTO future_days VALUES (nextval('ids'), '2017-09-05', 1, 902, true)"
    )
    conn.execute(
        "INSERT INTO future_days VALUES (nextval('ids'), '2017-08-13', 1, 901, true)"
    )
    conn.executemany(
        "INSERT INTO sales_feed VALUES (nextval('ids'), 'odd.csv', ?)",
        [[line] for line in FEED_LINES],
    )
    conn.execute(EXTRA_ROWS_SQL)
    for name in SCHEMAS:
        conn.execute(f"COPY {name} TO '{target_dir}/{name}.parquet'")
    return str(target_dir)
