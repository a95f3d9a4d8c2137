"""Column expressions shared by the jobs, and the per-row HTML helper."""
