"""Planning and composed jobs: what to fetch, load and rebuild, and the runs that do it."""
