SELECT * FROM served_trades
