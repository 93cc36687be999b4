"""Sources and sinks: table scans, quote payloads, CSV bar files, snapshots."""
