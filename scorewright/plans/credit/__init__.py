"""Credit scorecard pipelines: binning, scoring, validation and applicant file ingestion."""
