"""Sources and sinks: project tables, landed energy files and result writers."""
