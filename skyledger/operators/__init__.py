"""DataFrame-to-DataFrame operators of the job, one module per layer."""
