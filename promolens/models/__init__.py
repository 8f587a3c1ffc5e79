"""Training, evaluation, tuning and storage of the completion and spend models."""
