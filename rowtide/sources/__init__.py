"""Sources for stored tables, file streams, databases and message brokers."""
