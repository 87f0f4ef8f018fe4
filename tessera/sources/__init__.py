"""Sources and sinks: table folders, files in every supported format, and JDBC databases."""
