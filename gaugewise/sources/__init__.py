"""Sources and sinks: typed table readers, landed feed payloads, snapshots."""
