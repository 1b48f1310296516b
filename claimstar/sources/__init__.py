"""Sources and sinks: raw CSV and fixed-width files, staging tables, and the
typed star-schema tables."""
