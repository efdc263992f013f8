SELECT * EXCLUDE (price_change) FROM tick_changes
