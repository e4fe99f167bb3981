"""Column expressions shared by all jobs. All run natively in the JVM, without Python UDFs."""
