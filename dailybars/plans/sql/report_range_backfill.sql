SELECT * EXCLUDE (selection), selection = 'all' AS backfilled FROM archive_reports
WHERE trade_date >= '2022-01-04'
  AND selection = if(trade_date BETWEEN '2022-02-01' AND '2022-02-28', 'all', 'on_time')
