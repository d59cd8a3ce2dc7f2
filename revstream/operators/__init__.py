"""DataFrame -> DataFrame transforms over edits and the stored tables."""
