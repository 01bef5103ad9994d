"""Column expressions that run in the JVM and return null for invalid input, even in ANSI mode."""
