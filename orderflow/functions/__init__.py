"""Column expressions for text, numbers and dates. All run natively in the JVM and none raises on invalid input."""
