"""Structured Streaming jobs over message topics.

Each job reads its topic with a checkpoint, so a stopped job resumes where it
left off with no record lost or repeated: file sinks commit through the
checkpoint, and ``foreachBatch`` sinks write each micro-batch to a location
keyed by its batch id (or merge idempotently), so a replayed batch changes
nothing. Without a trigger, a job ends once everything that has arrived is processed; with one, it
keeps running until its caller sets ``stop``.
"""
