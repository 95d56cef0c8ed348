"""Data quality checks that report issues in the source feeds and how loads handled them."""
