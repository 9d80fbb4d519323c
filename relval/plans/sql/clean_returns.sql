SELECT DISTINCT ticker, date, if(isfinite(daily_returns), daily_returns, NULL) AS daily_returns FROM stock_returns
