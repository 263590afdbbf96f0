"""Data sources and sinks: tables, landing directories, databases and the video API."""
