WITH latencies AS (
  SELECT site, route, (epoch_us(min(arrived_at)) - epoch_us(win_end)) / 1e6 AS latency
  FROM ${listen_alert_feed}
  WHERE win_end IS NOT NULL AND code IS NOT NULL
  GROUP BY site, route, win_end, code
), lists AS (
  SELECT site, route, count(*) AS n, list(latency ORDER BY latency) AS sorted
  FROM latencies
  GROUP BY ALL
)
SELECT site, route, n AS alerts, sorted[ceil(n / 2)::BIGINT] AS p50_seconds,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_seconds, sorted[n] AS max_seconds
FROM lists
