"""Structured Streaming jobs over arriving headlines and feed documents.

Every function takes a streaming DataFrame (for example from
``sources.landed.read_headline_stream``) plus a checkpoint location, and
starts one or more queries.  The counting logic is the batch operators'
logic; only sinks, output modes, watermarks and triggers are added here.
"""
