"""Table schemas, readers and writers, and the shared folder that job outputs go to."""
