"""Generic DataFrame operators: relational helpers, statistics, anomalies, checks."""
