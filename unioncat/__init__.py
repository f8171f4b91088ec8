"""Union-catalogue engine on Spark.

Harvests MARC 21 records from OAI-PMH feed pages, keys and merges duplicate
records into a catalogue, annotates it with a book exchange (offers, demands,
votes), keeps it current incrementally or with Structured Streaming, and
answers search, facet and report queries -- all as DataFrame jobs.
"""

__version__ = "0.1.0"
