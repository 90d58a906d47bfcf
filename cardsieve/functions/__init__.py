"""Column expressions that take and return `Column`s and run inside the JVM."""
