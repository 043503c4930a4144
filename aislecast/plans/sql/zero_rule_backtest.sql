WITH sales AS (
    SELECT DISTINCT * FROM daily_sales
),
-- The origin is 2017-07-26, so the rules see every earlier day as if it were 21 days later.
known AS (
    SELECT store_nbr, item_nbr, salesdate + 21 AS seen_as, unit_sales FROM sales WHERE salesdate < DATE '2017-07-26'
),
idle AS (
    SELECT rule_name, store_nbr, item_nbr
    FROM (SELECT store_nbr, item_nbr, max(seen_as) AS last_date FROM known GROUP BY ALL)
    JOIN (
        VALUES ('idle_90', DATE '2017-05-16'), ('idle_60', DATE '2017-06-16'), ('idle_45', DATE '2017-07-01'),
            ('idle_30', DATE '2017-07-15'), ('combined', DATE '2017-07-15')
    ) AS cutoffs (rule_name, cutoff) ON last_date <= cutoff
),
stopped AS (
    SELECT store_nbr, item_nbr
    FROM known
    WHERE seen_as > DATE '2017-05-01' AND NOT (item_nbr = 30000001 AND store_nbr IN (5, 9))
    GROUP BY store_nbr, item_nbr
    HAVING (max(seen_as) BETWEEN DATE '2017-07-15' AND DATE '2017-08-03' AND avg(unit_sales) > 5)
        OR (max(seen_as) BETWEEN DATE '2017-08-04' AND DATE '2017-08-09' AND avg(unit_sales) > 50)
),
hits AS (
    SELECT *, true AS hit FROM (FROM idle UNION SELECT unnest(['stopped', 'combined']), * FROM stopped)
),
predicted AS (
    SELECT *, unnest(['none', 'idle_90', 'idle_60', 'idle_45', 'idle_30', 'stopped', 'combined']) AS rule_name
    FROM (SELECT DISTINCT * FROM holdout_forecast)
    WHERE pred_sales IS NOT NULL AND salesdate BETWEEN DATE '2017-07-26' AND DATE '2017-08-10'
),
scored AS (
    SELECT
        rule_name, hit, CASE WHEN perishable = 1 THEN 1.25 ELSE 1 END::DOUBLE AS w, greatest(unit_sales, 0) AS a,
        CASE WHEN hit THEN 0 ELSE ln(1 + greatest(pred_sales, 0)::DOUBLE) END AS lf, ln(1 + a::DOUBLE) AS la
    FROM predicted
    JOIN products USING (item_nbr)
    LEFT JOIN sales USING (store_nbr, item_nbr, salesdate)
    LEFT JOIN hits USING (rule_name, store_nbr, item_nbr)
),
scores AS (
    SELECT
        rule_name, count(*) AS n_rows, count(hit) AS rows_hit,
        coalesce(sum(a) FILTER (hit), 0)::DECIMAL(28, 3) AS missed_units,
        sqrt(sum(w * (lf - la) ** 2) / sum(w)) AS nwrmsle, sum(lf) / nullif(sum(la), 0) - 1 AS log_bias
    FROM scored
    GROUP BY rule_name
)
SELECT *, (SELECT nwrmsle FROM scores WHERE rule_name = 'none') - nwrmsle AS gain FROM scores
