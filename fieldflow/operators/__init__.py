"""DataFrame -> DataFrame operators of the work-order jobs."""
