"""Column expressions composed of built-in Spark functions and evaluated in the JVM."""
