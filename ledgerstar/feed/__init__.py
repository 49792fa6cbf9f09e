"""Processing of transaction lines and audit records, shared by batch and streaming jobs."""
