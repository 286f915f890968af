"""SQL statements stating what some jobs return, for checking the jobs."""
