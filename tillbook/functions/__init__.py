"""Column expressions shared by every job; all but one run inside the JVM."""
