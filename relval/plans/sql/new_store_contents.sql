-- uses: current_prices, start_of_year, ticker_master
SELECT 'v_load_dailyprices' AS name, 'view' AS kind, count(*) AS row_count FROM current_prices
UNION ALL SELECT 'v_load_dailysnapshot', 'view', count(*) FROM (SELECT DISTINCT * FROM daily_snapshot)
UNION ALL SELECT 'v_start_of_year', 'view', count(*) FROM start_of_year
UNION ALL SELECT 'v_load_tickers', 'view', count(*) FROM ticker_master
UNION ALL SELECT unnest(['liquid_universe', 'pairs_universe', 'spreads', 'lsr_feature', 'ed_feature',
                         'yearly_scores', 'lasso_feature', 'load_process_meta']), 'table', 0
