"""Column expressions shared by the operators: measures, dates, labels, hashes, calendars."""
