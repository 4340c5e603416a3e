"""Entity-mention analytics over web crawls, on Spark DataFrames.

Given a list of names, the library reads crawl manifests and WET text
records, finds the pages that mention each name, keeps a mention index keyed
by (period, url) that later loads update, counts pages for every name and
combination of names, lists the pages behind a name, and compares the counts
across crawl periods.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
