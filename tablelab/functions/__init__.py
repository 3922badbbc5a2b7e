"""Column expressions and small scalar helpers shared by the jobs."""
