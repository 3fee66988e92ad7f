"""Column expressions for amounts, times and text. All of them run in the JVM with code generation."""
