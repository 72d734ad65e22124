"""DataFrame -> DataFrame operators of the curation jobs."""
