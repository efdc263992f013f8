SELECT event_time AS __time, price AS "ZQVAN" FROM served_trades WHERE symbol = 'ZQVAN'
