"""Column-level building blocks. Everything here runs inside the JVM."""
