"""Readers for export directory trees, the sheets they contain, ledger workbooks and loaded tables."""
