"""Statistical models fitted to tick data."""
