"""Read and write files on any Hadoop-compatible file system."""
