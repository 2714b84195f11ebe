"""Jobs that compose operators with their readers and writers. Each takes its paths as arguments."""
