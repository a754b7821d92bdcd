"""Detect duplicate lines and exports that cause double counting."""
