"""Column expressions shared by the jobs. Each takes and returns a Spark ``Column``
and is made only of built-in functions, so it stays inside the JVM."""
