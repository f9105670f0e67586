"""Readers that parse workbooks and exported rows into orders, lines, cancellation notices, targets and traffic."""
