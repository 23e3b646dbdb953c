"""Table readers, log sources (Kafka or an offline file log) and sinks."""
