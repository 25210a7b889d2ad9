"""Load hourly observations across time zones from raw JSON responses into a star schema in local time."""
