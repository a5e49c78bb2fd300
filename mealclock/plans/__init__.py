"""End-to-end batch jobs composed of sources, operators and models."""
