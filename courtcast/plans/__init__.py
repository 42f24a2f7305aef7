"""End-to-end batch jobs: each reads its inputs, applies operators and publishes its outputs."""
