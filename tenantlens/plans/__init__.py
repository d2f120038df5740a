"""End-to-end jobs: marts, diagnostics, data tests and the trend refresh."""
