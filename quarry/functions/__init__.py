"""Column expressions shared by jobs. Everything here builds JVM-side Spark
expressions; nothing runs Python per row."""
