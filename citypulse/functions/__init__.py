"""Column expressions built only from Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM."""
