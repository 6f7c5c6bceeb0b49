"""DataFrame -> DataFrame operators of the news pipeline."""
