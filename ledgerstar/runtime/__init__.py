"""Runtime utilities shared by the jobs: file system access, scratch storage and concurrent job submission."""
