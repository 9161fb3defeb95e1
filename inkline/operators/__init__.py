"""DataFrame operators per area, shared by batch jobs and streaming micro-batches."""
