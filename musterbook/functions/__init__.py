"""Column expressions that clean text, numbers and dates. All of them run inside the JVM."""
