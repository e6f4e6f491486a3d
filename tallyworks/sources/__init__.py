"""Table schemas, file formats and the store that jobs publish their output to."""
