"""Package marker; see the modules for the jobs."""
