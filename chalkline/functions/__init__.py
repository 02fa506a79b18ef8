"""Column expressions for parsing and classifying schedule fields. All of them run in the JVM."""
