"""Loading loader files leniently and validating them against strict contracts."""
