"""Command-line entry points: the window statistics job, the dashboard refresher and the producer."""
