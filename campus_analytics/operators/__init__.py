"""DataFrame-to-DataFrame operators: cleaning, metrics, rankings and audits."""
