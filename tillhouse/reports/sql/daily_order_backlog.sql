-- uses: sales_before_and_after
WITH waits AS (
    SELECT sls_order_dt AS ordered, if(sls_ship_dt < sls_order_dt, sls_order_dt, sls_ship_dt) AS shipped,
           count(*) AS lines, coalesce(sum(sls_sales), 0) AS amount,
           count(*) FILTER (sls_ship_dt IS NULL AND raw.sls_ship_dt <> 0) AS garbled
    FROM sales_before_and_after GROUP BY ALL
), moves AS (
    SELECT day, lead(day) OVER (ORDER BY day) - day AS pause
    FROM (SELECT DISTINCT unnest([ordered, shipped]) AS day FROM waits WHERE ordered IS NOT NULL)
    WHERE day IS NOT NULL
), days AS (
    SELECT day + unnest(range(if(pause <= 366, pause, 1)))::INT AS day FROM moves
)
SELECT day, sum(if(ordered = day, lines, 0))::BIGINT AS lines_ordered,
       sum(if(shipped = day, lines, 0))::BIGINT AS lines_shipped,
       sum(if(shipped <= day, 0, lines))::BIGINT AS open_lines,
       sum(if(shipped <= day, 0, amount))::BIGINT AS open_amount, sum(garbled)::BIGINT AS unreadable_lines
FROM days JOIN waits ON ordered <= day
GROUP BY day
UNION ALL
SELECT ordered, sum(lines)::BIGINT, sum(if(shipped IS NULL, 0, lines))::BIGINT,
       sum(if(shipped IS NULL, lines, 0))::BIGINT, sum(if(shipped IS NULL, amount, 0))::BIGINT, sum(garbled)::BIGINT
FROM waits WHERE ordered IS NULL
GROUP BY ordered
