"""Writers: index loads, postings, summary CSVs and quarantine tables."""
