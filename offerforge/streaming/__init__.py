"""The crawl jobs as Structured Streaming queries over arriving stored responses."""
