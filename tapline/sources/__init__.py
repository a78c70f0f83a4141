"""Where data comes from: the input tables, request logs, raw objects, the paged fetcher and layer addresses."""
