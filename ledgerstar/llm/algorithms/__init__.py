"""Algorithms that run on bounded data within a single task. The operators handle partitioning and shuffling."""
