"""Sources and sinks: landed API pages and feeds, files, and versioned snapshots."""
