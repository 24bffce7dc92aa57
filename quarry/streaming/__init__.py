"""Structured Streaming jobs: parsing delimited records, merged shards,
checkpointed appends, per-batch views and counts, running counts kept as
queryable state, bounded collection, replayable consumption and log
delivery. Every sink is checkpointed, so a stopped job resumes where it
stopped without losing or repeating records."""
