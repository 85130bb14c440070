"""Column expressions. All run in the JVM except the name normalisation UDF in ``text``."""
