"""Column expressions (``Column -> Column``) used by the operators; all run inside the JVM."""
