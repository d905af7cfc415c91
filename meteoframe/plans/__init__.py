"""End-to-end jobs (cleaning, splitting, training) and the named report queries."""
