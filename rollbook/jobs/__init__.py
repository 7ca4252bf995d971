"""Jobs that read from a store, process the data and commit once. Every job is safe to rerun."""
