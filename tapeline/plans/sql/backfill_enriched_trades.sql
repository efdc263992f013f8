SELECT * FROM rebuilt_trades
