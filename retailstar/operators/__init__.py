"""DataFrame-to-DataFrame operators: enrichment, rule checks, audits and loads."""
