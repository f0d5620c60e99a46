"""Column expressions for statement and journal text, all evaluated inside the JVM."""
