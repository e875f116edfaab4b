"""DataFrame-to-DataFrame transformations: staging, marts, reports, analytics, quality, event log."""
