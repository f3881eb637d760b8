"""Column expressions for text parsing and time arithmetic. All of them run in the JVM."""
