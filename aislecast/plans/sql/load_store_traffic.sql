SELECT
    salesdate, sum(txn_count)::BIGINT AS txn_total, count(txn_count) AS stores_reporting,
    count(*) FILTER (store_nbr NOT IN (SELECT store_nbr FROM stores)) AS unknown_stores
FROM (SELECT DISTINCT * FROM store_traffic)
GROUP BY salesdate
