"""Multi-step jobs that read stored tables and write new table versions."""
