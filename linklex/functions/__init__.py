"""Column expressions. All use only Spark built-in functions and run inside the JVM."""
