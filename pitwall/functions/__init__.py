"""Column helpers: JVM-side expressions reused by the jobs."""
