"""Sources and sinks: landing zone, locations, recordings, recorded HTTP exchanges, tables."""
