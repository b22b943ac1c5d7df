WITH timed AS (FROM executed WHERE warehouse_id IS NOT NULL AND end_time > start_time),
loads AS (
    SELECT this.statement_id, this.warehouse_id, this.query_date, this.start_time,
        count(*) AS running
    FROM timed AS this
    JOIN timed AS other
        ON other.warehouse_id = this.warehouse_id
        AND other.start_time <= this.start_time AND this.start_time < other.end_time
    GROUP BY ALL
)
SELECT warehouse_id, query_date,
    count(*) AS statements,
    max(running) AS peak_concurrency,
    first(start_time ORDER BY running DESC, start_time) AS peak_time
FROM loads
GROUP BY ALL
