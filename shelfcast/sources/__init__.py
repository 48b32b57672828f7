"""Sources and sinks. Paths may refer to any file system accessible to Spark."""
