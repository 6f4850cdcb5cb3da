"""DataFrame -> DataFrame steps: cleaning, modelling, joins, analytics, profiling."""
