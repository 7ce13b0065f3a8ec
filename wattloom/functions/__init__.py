"""Column expressions for timestamps, numbers, codes and JSON. All of them run inside the JVM."""
