"""Jobs that build, save, validate and refresh flat patient billing extracts."""
