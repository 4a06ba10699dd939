"""Structured Streaming jobs over the line feed.

Feed messages land as Parquet files in a landing folder.  The ingest job
keeps one bit of state per distinct raw line (has it been delivered
before?), so redeliveries are dropped however late they come, and writes
each micro-batch's outputs into a folder named after the batch id: a batch
replayed after a failure overwrites its own folder, and the checkpoint
records progress, so a restart neither loses nor repeats rows.  Downstream
aggregations read the ingest output as a stream and keep their totals in
Spark's state store.
"""
