"""Reports, load pipeline, audit analytics, profiling and diagnostics."""
