"""Feed readers and storage for tables and reports."""
