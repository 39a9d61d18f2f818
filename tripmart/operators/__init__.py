"""DataFrame → DataFrame operators: cleaning, the trip fact, metrics, reports and audits."""
