"""Column expressions for parsing raw values and building measures. All run inside the JVM."""
