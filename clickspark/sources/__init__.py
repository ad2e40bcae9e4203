"""Reading and writing click logs on any Hadoop-compatible file system."""
