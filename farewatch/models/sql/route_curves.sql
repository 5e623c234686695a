SELECT origin, destination,
       ${models/stage_ratio days_ahead BETWEEN 0 AND 3} AS last_days,
       ${models/stage_ratio days_ahead BETWEEN 4 AND 10} AS last_week,
       ${models/stage_ratio days_ahead BETWEEN 11 AND 24} AS weeks_before,
       ${models/stage_ratio days_ahead > 24} AS early
FROM (${reports/relative_lows})
GROUP BY origin, destination
