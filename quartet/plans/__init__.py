"""Domain jobs: energy, catalog, telemetry, voting and learning."""
