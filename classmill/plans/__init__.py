"""End-to-end jobs that combine sources, operators, models and sinks."""
