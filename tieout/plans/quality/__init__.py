"""Data quality checks that detect lines and amounts lost during standardization."""
