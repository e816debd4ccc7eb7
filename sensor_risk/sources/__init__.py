"""Sources and sinks: tables, files, streams and the metric history."""
