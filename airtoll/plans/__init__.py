"""End-to-end batch jobs, each taking input locations and output directories."""
