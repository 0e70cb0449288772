"""DataFrame -> DataFrame operators: the reusable building blocks of the jobs."""
