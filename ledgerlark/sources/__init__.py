"""Sources and sinks: the object bucket, CSV bodies, workbooks and published snapshots."""
