"""Storage for intermediate and merged results: directories, scratch space and merge tables."""
