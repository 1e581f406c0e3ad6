"""Column functions shared by batch and streaming jobs (all JVM-side)."""
