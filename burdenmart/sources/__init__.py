"""Sources and sinks: landed admission files, population API responses, tables on storage."""
