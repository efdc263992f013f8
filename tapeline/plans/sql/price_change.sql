SELECT * EXCLUDE (change_percentage) FROM tick_changes
