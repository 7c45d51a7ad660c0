"""Sources and sinks: event readers, the saved summary tables, CSV export and the notes store."""
