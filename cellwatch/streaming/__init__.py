"""Structured Streaming jobs over the ticket feed, the export files and the KPI feed.

Every job keeps its progress in a checkpoint folder and writes through a sink
that tolerates a replayed micro-batch: the file sink for appends (its commit log
makes each batch visible once), and ``foreachBatch`` writes that overwrite a
folder named after the batch id, so a batch run again after a failure replaces
its own earlier output instead of adding to it.
"""
