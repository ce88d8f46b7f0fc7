"""Multi-step batch jobs that publish their tables and a report to an output directory."""
