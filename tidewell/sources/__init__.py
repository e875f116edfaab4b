"""Reading raw tables and landed API responses, typed empty feeds, and replaceable tables."""
