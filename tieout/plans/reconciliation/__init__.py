"""Reports that reconcile the totals of the loaded lines with the ledger, and downstream analyses."""
