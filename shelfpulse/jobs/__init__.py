"""Entry points that read their inputs, run an analysis and write its outputs."""
