SELECT * EXCLUDE (price_change, change_percentage) FROM tick_changes
