"""Column expressions for timestamps, catalogue text and MARC records. All of them run natively in the JVM."""
