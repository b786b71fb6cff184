"""Daily payment validation and reports for the collections team."""
