"""Entity resolution: match folder names and ledger keys that refer to the same practitioner."""
