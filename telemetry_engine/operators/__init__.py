"""DataFrame-to-DataFrame operators: quality rules, series metrics, reports."""
