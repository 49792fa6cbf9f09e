"""Source preparation, loading and post-load validation for the star schema."""
