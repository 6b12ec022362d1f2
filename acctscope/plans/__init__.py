"""Jobs: request batches, versioned outputs and the table-level entry points."""
