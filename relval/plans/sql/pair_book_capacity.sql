-- uses: funds = funds_by_size, fund_fills
SELECT year(date) AS year, capital, participation, count(*) AS ticker_days,
       count(*) FILTER (position != target) AS limited, sum(abs(fill)) AS turnover,
       sum(abs(target - position)) AS unfilled, sum(profit) AS profit, sum(target_profit) AS target_profit,
       sum(target_profit) - sum(profit) AS shortfall
FROM fund_fills GROUP BY year(date), capital, participation
