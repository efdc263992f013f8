SELECT * FROM raw_changelog
