"""Models trained on historical exports and on review notes from earlier reports."""
