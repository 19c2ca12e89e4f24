"""Column expressions for cleaning raw export values. All of them run inside the JVM."""
