"""End-to-end jobs that read inputs, apply operators and models, and save the results."""
