"""DataFrame -> DataFrame building blocks of the reporting jobs."""
