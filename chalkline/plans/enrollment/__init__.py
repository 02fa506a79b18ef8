"""Department, course and class size trends, plus dashboard extracts."""
