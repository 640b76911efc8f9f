"""Reading impression tables and landed JSON lines; writing result sinks."""
