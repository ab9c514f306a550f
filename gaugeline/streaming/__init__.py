"""Structured Streaming jobs of the pipeline.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off. Sinks are idempotent per micro-batch id: a batch replayed
after a failure adds nothing twice.
"""
