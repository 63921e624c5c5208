"""Column expressions for timestamps, JSON and text, all evaluated in the JVM."""
