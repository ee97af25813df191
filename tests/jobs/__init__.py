"""End-to-end job tests covering stored output, restart behavior and estimate accuracy."""
