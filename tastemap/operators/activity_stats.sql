-- params: min_user=50 min_item=110
SELECT kind, count(*) AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
  quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max
FROM {{activity_counts}} AS a
GROUP BY kind
