"""Sources and sinks for records, rules and tables."""
