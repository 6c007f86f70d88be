"""Sources and sinks: uploaded CSV files, the staging table and CSV exports."""
