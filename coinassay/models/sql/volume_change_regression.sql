-- Solved in two steps: what capitalisation explains is first taken out of both the move and the volume.
-- uses: closes
WITH examples AS (
    SELECT ln(total_volume) AS v, ln(market_cap) AS c, abs(change_24h) AS y
    FROM closes
    WHERE total_volume > 0 AND market_cap > 0 AND change_24h IS NOT NULL
), residuals AS (
    SELECT *, v - regr_slope(v, c) OVER () * c AS v_left, y - regr_slope(y, c) OVER () * c AS y_left FROM examples
), by_volume AS (
    SELECT *, CASE WHEN nullif(var_pop(c) OVER (), 0) > 0 AND var_pop(v_left) OVER () > 1e-12 * var_pop(v) OVER ()
                   THEN regr_slope(y_left, v_left) OVER () END AS volume_slope
    FROM residuals
)
SELECT count(*) AS examples, regr_intercept(y - volume_slope * v, c) AS intercept,
       max(volume_slope) AS log_volume_coef, regr_slope(y - volume_slope * v, c) AS log_cap_coef,
       1 - var_pop(y_left - volume_slope * v_left) / nullif(var_pop(y), 0) AS r_squared
FROM by_volume
