"""End-to-end batch jobs that read from input paths and write outputs."""
