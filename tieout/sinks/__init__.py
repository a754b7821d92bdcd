"""Writers for tables, workbooks and incrementally updated tables."""
