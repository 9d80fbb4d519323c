-- uses: traded_signals = acted_signals, pair_book_backtest
SELECT * FROM pair_book_backtest
