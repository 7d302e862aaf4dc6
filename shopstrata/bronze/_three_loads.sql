schedule(load_id, moment, lookback) AS (
    SELECT *, INTERVAL 0 HOUR FROM (VALUES (1, TIMESTAMP '2019-01-15'), (2, '2019-02-01'), (3, 'infinity'))
),
$replayed_loads
