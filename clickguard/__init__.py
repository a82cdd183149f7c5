"""Request-rate bot detection for click traffic, on Spark tables and streams.

The package decodes click events from message topics and JSON-lines files,
counts requests per client address in event-time windows, flags addresses
that exceed a rate limit, keeps them in an expiring ban list, tags every
click that falls inside a ban and upserts the tagged clicks into a keyed
access log.  Everything is expressed with DataFrame and Structured Streaming
operations so that the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` - column expressions (payload unwrapping, key cleaning,
  ban coverage).
* ``sources`` - readers for the message topic, JSON-lines folders and the
  two stores.
* ``operators`` - batch operators: window counts, detections, tagging,
  ban expiry, reconciliation, data-quality counts.
* ``sinks`` - the versioned Parquet stores (ban list, access log) and the
  console preview.
* ``streaming`` - the streaming forms of counting, tagging and the
  end-to-end jobs.
* ``plans`` - ready-made jobs that run over a folder of tables.
"""

from clickguard.config import DetectionRule, DEFAULT_RULE, STRICT_RULE

__all__ = ["DetectionRule", "DEFAULT_RULE", "STRICT_RULE"]
