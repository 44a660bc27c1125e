"""Low-cost, single-pass estimates for profiling large inputs."""
