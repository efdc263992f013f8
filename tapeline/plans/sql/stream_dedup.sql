SELECT * FROM message_changelog
