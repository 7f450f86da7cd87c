"""Health monitoring for the topic and its consumer jobs."""
