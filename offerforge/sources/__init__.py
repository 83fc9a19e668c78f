"""Reading the stored tables, and writing the engine's tables, feeds and lists."""
