"""Feed readers, ratings-line parsing, table sinks and publishing."""
