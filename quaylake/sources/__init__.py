"""Sources and sinks: the given tables, landed text, archives, the lake and JDBC."""
