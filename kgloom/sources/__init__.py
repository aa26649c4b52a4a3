"""Input schemas and readers, and the store: snapshots, the triple graph, logs and exports."""
