"""DataFrame-to-DataFrame operators: typing, quality rules, splits and reports."""
