"""Jobs over stored tables and files: read by name, compute, write, keep state."""
