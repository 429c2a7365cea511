"""Column expressions for the monitoring rules. All of them run inside the JVM."""
