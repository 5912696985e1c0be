"""Building several independent DataFrames at once.

Building a panel reads small metadata (file catalogs, layout fields, column headers) in short
Spark jobs.  When a job needs several independent sources, their metadata reads are submitted
from separate threads so they overlap instead of queueing one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def build_all(*builders):
    """Calls every zero-argument ``builder`` concurrently and returns their results in order."""
    with ThreadPoolExecutor(max_workers=max(1, len(builders))) as pool:
        futures = [pool.submit(b) for b in builders]
        return [f.result() for f in futures]
