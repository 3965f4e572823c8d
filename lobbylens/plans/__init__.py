"""Named jobs: each takes a session and the folder of landing tables and returns a DataFrame."""
