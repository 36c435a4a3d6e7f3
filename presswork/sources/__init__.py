"""Sources and sinks: extracts, delimited text, zone writers, the catalog and JDBC."""
