"""Data sources and sinks: CSV lines, write requests, stored tables and exports."""
