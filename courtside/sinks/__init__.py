"""Table sinks: append-new, overwrite, keyed replacement, snapshot refresh, CSV export."""
