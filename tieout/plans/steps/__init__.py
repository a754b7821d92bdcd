"""Individual steps of the main pipeline, for tracing an unexpected value to its source."""
