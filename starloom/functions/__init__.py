"""Column expressions. All are composed of Spark's built-in functions and run in the JVM."""
