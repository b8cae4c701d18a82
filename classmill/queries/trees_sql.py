"""DuckDB reference queries for :mod:`.trees`."""

from classmill.operators.prepare import Roles
from classmill.queries.datasets import HANDLING_TASK, SHIPMENT_NUMERIC_COLUMNS
from classmill.queries.shared_sql import prepared_sql

BEST_SPLITS_SQL = f"""
    WITH cells AS (
        UNPIVOT (FROM {prepared_sql("shipments", HANDLING_TASK, Roles(SHIPMENT_NUMERIC_COLUMNS, ()))} WHERE trains)
        ON {", ".join(SHIPMENT_NUMERIC_COLUMNS)} INTO NAME feature VALUE threshold),
    counts AS (SELECT feature, threshold, handling, count(*) AS n FROM cells GROUP BY ALL),
    sides AS (
        SELECT feature, threshold, sum(n) OVER class AS size,
            sum(coalesce(n, 0)) OVER (class ORDER BY threshold) AS l, size - l AS r
        FROM (SELECT DISTINCT feature, threshold FROM cells)
        JOIN (SELECT DISTINCT feature, handling FROM cells) USING (feature)
        LEFT JOIN counts USING (feature, threshold, handling)
        WINDOW class AS (PARTITION BY feature, handling)),
    candidates AS (
        SELECT feature, threshold, sum(l)::BIGINT AS n_left,
            ((sum(l * l) * sum(r) + sum(r * r) * sum(l)) / (sum(l) * sum(r)) - sum(size * size) / sum(size))
                / sum(size) AS gain
        FROM sides GROUP BY feature, threshold HAVING sum(r) > 0)
    SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1"""
