"""Ready-made reports and jobs that read a folder of tables."""
