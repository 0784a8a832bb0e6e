WITH raw AS (SELECT DISTINCT * FROM record_revisions)
SELECT to_timestamp((floor(epoch(published_at) / 86400) - days_back) * 86400) AS window_start,
       prscrbr_state_abrvtn,
       count(*) AS revisions,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (NOT withdrawn AND tot_clms IS NULL) AS suppressed,
       count(*) FILTER (received_at > published_at + INTERVAL 1 HOUR) AS late
FROM (SELECT *, unnest(range(7)) AS days_back FROM (${parsed_rows}))
GROUP BY ALL
