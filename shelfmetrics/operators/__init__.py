"""DataFrame transformations shared by the jobs, reports and streams."""
