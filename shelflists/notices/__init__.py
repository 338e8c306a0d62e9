"""Borrower notices, grouped by template and day and parsed for delivery."""
