"""Data sources and sinks: input tables, the weather service and the warehouse."""
