"""Per-frame helpers that run inside Spark tasks: decoders and detectors."""
