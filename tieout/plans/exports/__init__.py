"""Jobs over raw export files: end-to-end runs, incremental ingestion, and file and header audits."""
