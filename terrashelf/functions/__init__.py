"""Column expressions. All run in the JVM, except for the YAML and XML parsers."""
