"""DataFrame -> DataFrame jobs over the stored tables."""
