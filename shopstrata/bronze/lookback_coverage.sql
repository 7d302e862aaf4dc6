WITH $all_versions,
marked AS (
    SELECT table_name,
           max(epoch_us(updated_at)) OVER (
               PARTITION BY table_name ORDER BY epoch_us(committed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(updated_at) AS behind
    FROM all_versions
)
SELECT table_name, lookback_minutes, count(*) AS versions,
       count(*) FILTER (behind > lookback_minutes::BIGINT * 60000000) AS versions_at_risk
FROM (SELECT *, unnest([0, 1, 10, 60, 360, 1440]) AS lookback_minutes FROM marked)
GROUP BY ALL
