"""Row-level steps of the pipeline: hold and release, pricing, enrichment, reports."""
