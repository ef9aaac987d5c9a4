"""Sources and sinks: the raw feed, stored tables, the class lookup, JDBC."""
