"""Sources and sinks: landed tables, response bodies, CSV exports and the daily store."""
