"""Column expressions built from native Spark functions, so they run entirely in the JVM."""
