"""Ledger maintenance: key cleanup and corrections."""
