WITH continued AS (
    SELECT store_nbr, item_nbr, min(salesdate) AS promo_start, max(salesdate) AS promo_end
    FROM future_days
    WHERE onpromotion
    GROUP BY ALL
    HAVING count_if(salesdate > DATE '2017-08-15') BETWEEN 11 AND 15
        AND count_if(salesdate BETWEEN DATE '2017-08-16' AND DATE '2017-08-18') >= 2
)
SELECT row_id, store_nbr, item_nbr, salesdate, promo_start, promo_end
FROM future_days JOIN continued USING (store_nbr, item_nbr)
WHERE NOT onpromotion AND salesdate BETWEEN promo_start AND promo_end
