-- uses: log_returns
SELECT coin_id, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(log_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
            THEN corr(log_return, market) END AS correlation
FROM (SELECT *, avg(log_return) OVER (PARTITION BY date) AS market FROM log_returns WHERE log_return IS NOT NULL)
GROUP BY coin_id
HAVING count(*) >= 10
