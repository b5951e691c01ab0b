"""DataFrame building blocks: decoding, windowing, rule matching and skew-safe ordering."""
