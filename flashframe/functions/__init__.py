"""Column expressions shared by operators and jobs (all JVM-side built-ins)."""
