-- Five-star ratings per brand over the shards of the report window.
SELECT brand, SUM(five) AS amount
FROM app_ratings
WHERE shard BETWEEN :start_date AND :end_date
GROUP BY brand
