"""Sources and sinks: stored tables, the device topic, history and report tables,
wide-column cells, delimited and text files, keyed JSON messages and JDBC."""
