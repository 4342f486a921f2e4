"""Data sources and sinks: datasets, landing directories, the venue and stored tables."""
