"""Read from tables, files, topics and the results service, and publish outputs."""
