"""pagetables: Spark jobs that turn stored web responses into clean, typed tables.

The input is a table of captured HTTP responses (``captures``) plus seed lists of
doctor, hospital and info-page links.  The jobs in :mod:`pagetables.plans` resolve each
request to its best stored response, decode GBK/UTF-8 bodies, parse JSON and HTML, and
write articles, votes, gifts, affiliations, hospitals and daily snapshot tables.
"""

from pagetables.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
