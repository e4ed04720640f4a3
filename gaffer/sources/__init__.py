"""Sources and sinks: stored tables, landed documents, versioned store, CSV export, fetching."""
