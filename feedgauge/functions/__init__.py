"""Column expressions shared by all operators. All of them run inside the JVM."""
