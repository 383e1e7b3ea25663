-- Web visits per company over the months of the report window.
SELECT company, SUM(NULLIF(visits, DOUBLE('NaN'))) AS amount
FROM web_traffic
WHERE month BETWEEN :start_date AND :end_date
GROUP BY company
