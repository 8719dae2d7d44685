"""Text report writers. Each refuses to write into an existing folder."""
