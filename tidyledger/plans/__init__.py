"""The resale cleaning job: its stages, its zones, and the batch jobs and reports built on them."""
