"""Column expressions. All use Spark's built-in functions and run inside the JVM."""
