"""DataFrame -> DataFrame operators over records, quotes, ticks and settings."""
