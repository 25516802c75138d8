"""DataFrame-to-DataFrame operators: cleaning, file selection, indices, reports."""
