"""Read-only reports for list diagnostics, validation and alternative title rankings."""
