"""The read-sweep batch job: raw sweep lines to fail bit counts per page and address."""
