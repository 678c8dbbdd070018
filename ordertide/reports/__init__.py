"""Read-only reports on the order stream and on the totals published from it."""
