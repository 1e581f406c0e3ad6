"""Reading and writing: table folders, catalog tables, topics and sinks."""
