${plans/run_daily_etl}
