"""Column expressions, built only from functions that run inside the JVM."""
