"""Read and write files and tables on any Hadoop-compatible file system."""
