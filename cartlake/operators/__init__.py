"""Pure ``DataFrame -> DataFrame`` operators: cleaning, reports, checks and file verdicts."""
