"""Column expressions for the registry's value formats. All of them run in the JVM."""
