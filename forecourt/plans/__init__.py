"""The batch jobs: landing, mapping upload, transformation, marts, incremental loads and the daily run."""
