"""Sources and sinks: landing JSON lines, parquet exports, layered tables."""
